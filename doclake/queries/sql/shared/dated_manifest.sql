SELECT * EXCLUDE (starts, ends),
       CASE WHEN regexp_full_match(starts, '\d{4}-\d\d-\d\d') AND starts >= '0001'
            THEN try_cast(starts AS DATE) END AS effective_day,
       CASE WHEN regexp_full_match(ends, '\d{4}-\d\d-\d\d') AND ends >= '0001'
            THEN try_cast(ends AS DATE) END AS expiration_day
FROM (
    SELECT *, trim(effective_date, $SPACES) AS starts, trim(expiration_date, $SPACES) AS ends
    FROM manifest_rows
)
