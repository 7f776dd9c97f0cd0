-- Staged offers not yet in silver, with their company and whether it is usable.
WITH p AS (
  SELECT id_offer, collected_at, json_extract_string(try_cast(raw_result AS JSON), '$.company_name') AS c
  FROM staged_offers s WHERE NOT EXISTS (SELECT 1 FROM silver_offers o WHERE o.id_offer = s.id_offer))
SELECT id_offer, collected_at, c AS company_name, coalesce((c IS NOT NULL AND c NOT IN ('', 'null', 'Empresa confidencial')), false) AS valid_company FROM p
