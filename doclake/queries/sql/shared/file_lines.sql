-- The extra ranges are cased characters outside the letter categories, such as º and Ⅳ.
WITH pieces AS (
    SELECT file_name, page_number, place, trim(piece, $SPACES) AS line
    FROM extract_pages,
         unnest(regexp_split_to_array(page_text, '[$BREAK]')) WITH ORDINALITY AS p(piece, place)
), lines AS (
    SELECT file_name, page_number, line,
           row_number() OVER (PARTITION BY file_name ORDER BY page_number, place) AS line_number,
           regexp_matches(line, '\p{L}') AND regexp_matches(line, '[\p{Lu}Ⅰ-ⅯⒶ-Ⓩ]')
               AND NOT regexp_matches(line, '[\p{Ll}\p{Lt}ªºⅰ-ⅿⓐ-ⓩ]') AS is_heading,
           len([t FOR t IN regexp_extract_all(line, $TERM) IF lower(t) IN ('must', 'shall', 'required')])
               AS obligation_count
    FROM pieces
    WHERE line <> ''
)
SELECT *, sum(is_heading::INT) OVER (PARTITION BY file_name ORDER BY line_number) AS block
FROM lines
