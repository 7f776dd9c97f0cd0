-- Landing file versions with no successful load recorded.
WITH v AS (
  SELECT file_key, file_mtime, min(source) AS source, count(*) AS n_blocks,
         md5(file_key || '|' || CAST(epoch_us(file_mtime) AS VARCHAR)) AS file_id
  FROM landing_blocks GROUP BY file_key, file_mtime)
SELECT file_id, file_key, file_mtime, source, n_blocks FROM v
WHERE file_id NOT IN (SELECT file_id FROM ingest_ledger WHERE status = 'success')
