-- Each staged row's company and whether it is usable.
WITH p AS (
  SELECT id_offer, collected_at, json_extract_string(try_cast(raw_result AS JSON), '$.company_name') AS c
  FROM staged_offers)
SELECT id_offer, collected_at, c AS company_name, coalesce((c IS NOT NULL AND c NOT IN ('', 'null', 'Empresa confidencial')), false) AS valid FROM p
