-- Offers whose effective date lies within 7 days before 2026-07-01.
SELECT id_offer, CASE WHEN published_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND published_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
            THEN published_at ELSE collected_at END AS effective_at FROM silver_offers
WHERE CASE WHEN published_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND published_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
            THEN published_at ELSE collected_at END >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
