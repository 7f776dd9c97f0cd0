-- Publication date when plausible, else collection date, and the whole days to 2026-07-01.
SELECT id_offer, CASE WHEN published_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND published_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
            THEN published_at ELSE collected_at END AS effective_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(CASE WHEN published_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND published_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
            THEN published_at ELSE collected_at END)) / 86400000000.0) AS BIGINT) AS age_days
FROM silver_offers
