SELECT file_name, modified_ts, sha256(content) AS checksum, octet_length(content) AS file_size_bytes,
       CASE WHEN contains(file_name[2:], '.') THEN lower(string_split(file_name, '.')[-1]) ELSE '' END
           AS file_extension,
       replace(replace(try(decode(content)), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS text
FROM landing_files
