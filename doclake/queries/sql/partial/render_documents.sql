SELECT document_id, concat(
    '# ',
    array_to_string(list_transform(
        string_split(document_type, ''),
        lambda letter, i: if(regexp_matches(document_type[i - 1], '\p{L}'), lower(letter), upper(letter))
    ), ''),
    E' Document\n\nDocument ID: ', document_id, E'\nBusiness Unit: ', business_unit,
    E'\nRegulatory Domain: ', regulatory_domain, E'\nSensitivity: ', sensitivity_level,
    E'\nOwner: ', owner_name, ' (', owner_email, E')\nEffective Date: ', effective_date,
    E'\nExpiration Date: ', expiration_date, E'\n\n'
) AS header_text
FROM current_manifest
