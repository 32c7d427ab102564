SELECT * EXCLUDE (source_path, content_path), false AS is_new FROM first_landings
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '2024-06-30 00:00:00+00' AS ingest_ts, true AS is_new
FROM landed_versions ANTI JOIN first_landings USING (document_id, checksum)
