-- Unenriched bronze offers per source, largest first.
WITH counts AS (
  SELECT api_source, count(*) AS n_waiting FROM bronze_offers b
  WHERE NOT EXISTS (SELECT 1 FROM staged_offers s WHERE s.id_offer = b.id_job) GROUP BY api_source)
SELECT CAST(row_number() OVER (ORDER BY n_waiting DESC, api_source ASC NULLS LAST) AS BIGINT) AS rank, api_source, n_waiting
FROM counts
