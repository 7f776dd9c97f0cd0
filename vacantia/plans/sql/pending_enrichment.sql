-- Bronze offers no staged row carries yet.
SELECT id_job, api_source, company, collected_at FROM bronze_offers b
WHERE NOT EXISTS (SELECT 1 FROM staged_offers s WHERE s.id_offer = b.id_job)
