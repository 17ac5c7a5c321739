SELECT yr_mo, row_number() OVER (ORDER BY yr_mo NULLS LAST)::INT AS month_no, count(*) AS row_count
FROM all_sales
GROUP BY yr_mo
