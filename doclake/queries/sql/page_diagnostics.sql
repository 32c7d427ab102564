SELECT file_name, page_number,
       len([line FOR line IN regexp_split_to_array(page_text, '[$BREAK]')
            IF len(regexp_extract_all(trim(line, $SPACES), '[|\t]')) >= 2]) >= 2 AS has_tables,
       regexp_matches(page_text, '(?i)/s/|(^|[^\p{L}\p{N}])(signed by|signature)([^\p{L}\p{N}]|\z)')
           AS has_signatures,
       'plaintext' AS extraction_engine, NULL::DOUBLE AS ocr_confidence, NULL::INT AS rotation_degrees
FROM extract_pages
