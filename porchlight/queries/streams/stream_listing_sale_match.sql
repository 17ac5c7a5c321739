SELECT
    listing_key, listing.extract_month AS listed_month, sale.extract_month AS sold_month,
    listing.list_price, sale.close_price,
    CASE WHEN listing.list_price > 0 AND sale.close_price > 0
        THEN sale.close_price / listing.list_price END AS sale_to_list
FROM typed_records AS listing JOIN all_sales AS sale USING (listing_key)
WHERE listing.mls_status = 'Active' AND sale.extract_month - listing.extract_month BETWEEN 0 AND 184
