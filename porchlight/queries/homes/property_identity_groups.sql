WITH RECURSIVE addresses AS (
    SELECT DISTINCT listing_key, home FROM prepared_records WHERE listing_key IS NOT NULL
),
links AS (
    SELECT DISTINCT one.listing_key AS reached, other.listing_key AS neighbour
    FROM addresses AS one JOIN addresses AS other USING (home)
),
reach AS (
    SELECT listing_key, listing_key AS reached FROM addresses
    UNION
    SELECT listing_key, neighbour FROM reach JOIN links USING (reached)
)
SELECT listing_key, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
