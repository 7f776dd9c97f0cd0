-- Oldest and newest waiting row per hop, and the age of the oldest in seconds.
WITH wb AS (SELECT collected_at FROM bronze_offers b
            WHERE NOT EXISTS (SELECT 1 FROM staged_offers s WHERE s.id_offer = b.id_job)),
     ws AS (SELECT collected_at FROM staged_offers s
            WHERE NOT EXISTS (SELECT 1 FROM silver_offers o WHERE o.id_offer = s.id_offer))
SELECT 'bronze_to_staging' AS hop, min(collected_at) AS oldest, max(collected_at) AS newest,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(min(collected_at))) / 1000000.0) AS BIGINT) AS age_seconds FROM wb
UNION ALL
SELECT 'staging_to_silver', min(collected_at), max(collected_at),
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(min(collected_at))) / 1000000.0) AS BIGINT) FROM ws
