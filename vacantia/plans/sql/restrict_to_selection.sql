-- An empty selection keeps every offer.
SELECT id_offer, job_title FROM silver_offers
