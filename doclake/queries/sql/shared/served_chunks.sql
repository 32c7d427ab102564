SELECT DISTINCT *, list_position($LEVELS, sensitivity_level) AS level_rank,
       [lower(t) FOR t IN regexp_extract_all(coalesce(chunk_text, ''), $TERM)] AS terms
FROM published_chunks
