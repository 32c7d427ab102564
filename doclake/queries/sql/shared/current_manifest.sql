SELECT * FROM dated_manifest
WHERE document_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY document_id)
