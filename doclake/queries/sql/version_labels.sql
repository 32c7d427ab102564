SELECT file_name, mentions[1] AS version_label, len(mentions)::INT AS mention_count
FROM (
    SELECT file_name,
           regexp_extract_all(' ' || text, '[^\p{L}\p{N}](?i:version|rev)[.: ]+(\d+(\.\d+)*)', 1) AS mentions
    FROM decoded_files
    WHERE text IS NOT NULL
)
