WITH pieces AS (
    SELECT file_name, section_order, generate_subscripts(found, 1) AS place, unnest(found) AS piece,
           len(found) AS n
    FROM (SELECT *, regexp_extract_all(section_text, '[^$SPACE]+[$SPACE]*') AS found FROM file_sections)
), tokens AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY file_name, section_order ORDER BY place)
              - length(piece) AS token_start
    FROM pieces
), spans AS (
    SELECT file_name, section_order, j, count(*)::INT AS token_count,
           min(token_start)::INT AS start_char_offset,
           max(token_start + length(trim(piece, $SPACES)))::INT AS end_char_offset
    FROM tokens, unnest([(place - 1) // 450 - 1, (place - 1) // 450]) AS u(j)
    WHERE j BETWEEN 0 AND ceil(greatest(n - 500, 0) / 450) AND place <= 450 * j + 500
    GROUP BY ALL
)
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY section_order, j) - 1)::INT AS chunk_index,
       section_id, section_text[start_char_offset + 1:end_char_offset] AS chunk_text, token_count,
       start_char_offset, end_char_offset
FROM spans JOIN file_sections USING (file_name, section_order)
