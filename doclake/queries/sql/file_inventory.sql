SELECT file_name, row_number() OVER (ORDER BY file_name) AS list_position, file_extension,
       file_size_bytes, checksum
FROM decoded_files
