-- Rows per layer and rows waiting for the next one.
SELECT 'bronze' AS layer, (SELECT count(*) FROM bronze_offers) AS n_rows,
       (SELECT count(*) FROM bronze_offers b WHERE NOT EXISTS (SELECT 1 FROM staged_offers s WHERE s.id_offer = b.id_job)) AS n_waiting
UNION ALL
SELECT 'staging', (SELECT count(*) FROM staged_offers),
       (SELECT count(*) FROM staged_offers s WHERE NOT EXISTS (SELECT 1 FROM silver_offers o WHERE o.id_offer = s.id_offer))
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver_offers), NULL
UNION ALL SELECT 'profiles', (SELECT count(*) FROM user_profiles), NULL
