-- Newest collection time and row count of the silver offer table.
SELECT max(collected_at) AS newest_collected_at, count(*) AS n_rows FROM silver_offers
