-- All sales and listings as stored.
SELECT 'sold' AS dataset, * FROM sold
UNION ALL BY NAME
SELECT 'listings' AS dataset, * FROM listings
