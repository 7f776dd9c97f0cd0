-- Staged offers missing from silver, by reason.
WITH p AS (
  SELECT json_extract_string(try_cast(raw_result AS JSON), '$.company_name') AS c
  FROM staged_offers s WHERE NOT EXISTS (SELECT 1 FROM silver_offers o WHERE o.id_offer = s.id_offer))
SELECT CASE WHEN coalesce((c IS NOT NULL AND c NOT IN ('', 'null', 'Empresa confidencial')), false) THEN 'valid_not_transferred' ELSE 'invalid_company' END AS reason,
       count(*) AS n_rows
FROM p GROUP BY 1
