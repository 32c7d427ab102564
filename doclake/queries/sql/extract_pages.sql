WITH split AS (
    SELECT file_name,
           [p FOR p IN [trim(piece, $SPACES) FOR piece IN string_split(text, chr(12))] IF p <> ''] AS found,
           if(len(found) = 0, [''], found) AS page_texts
    FROM decoded_files
    WHERE text IS NOT NULL
)
SELECT file_name, generate_subscripts(page_texts, 1)::INT AS page_number, unnest(page_texts) AS page_text
FROM split
