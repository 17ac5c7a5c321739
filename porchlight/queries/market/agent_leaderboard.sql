WITH sales AS (
    SELECT county_or_parish, read_name(list_agent_full_name) AS agent, close_price
    FROM home_sales
    WHERE listing_key IS NOT NULL AND county_or_parish IS NOT NULL AND close_price > 0 AND agent <> ''
    QUALIFY row_number() OVER (
        PARTITION BY listing_key ORDER BY extract_month DESC, close_price DESC, county_or_parish DESC, agent DESC
    ) = 1
),
agents AS (
    SELECT county_or_parish, agent, count(*) AS sale_count, sum(close_price) AS sales_volume FROM sales GROUP BY ALL
)
SELECT
    county_or_parish,
    row_number() OVER (PARTITION BY county_or_parish ORDER BY sales_volume DESC, agent)::INT AS agent_rank,
    agent, sale_count, sales_volume,
    sales_volume / sum(sales_volume) OVER (PARTITION BY county_or_parish) AS volume_share
FROM agents
QUALIFY agent_rank <= 10
