WITH cleaned AS (
    SELECT document_id, lower(nullif(trim(document_type, $SPACES), '')) AS doc_type,
           coalesce(
               [u FOR u IN ['Compliance', 'Risk', 'Legal', 'Operations']
                IF lower(u) = lower(trim(business_unit, $SPACES))][1],
               nullif(trim(business_unit, $SPACES), '')
           ) AS business_unit,
           upper(nullif(trim(regulatory_domain, $SPACES), '')) AS regulatory_domain,
           lower(nullif(trim(sensitivity_level, $SPACES), '')) AS sensitivity_level,
           effective_day AS effective_date, expiration_day AS expiration_date,
           lower(nullif(trim(owner_email, $SPACES), '')) AS owner_email
    FROM current_manifest
), owners AS (
    SELECT document_id, last(owner_org ORDER BY reviewed_ts, review_id) AS owner_org
    FROM document_reviews
    WHERE owner_org IS NOT NULL
    GROUP BY document_id
)
SELECT cleaned.*, coalesce(owner_org, business_unit) AS owner_org
FROM cleaned LEFT JOIN owners USING (document_id)
