WITH counted AS (
    SELECT m.document_id, count(c.chunk_id) AS chunk_count, count(*) FILTER (is_sound) AS embedded_count,
           len([field FOR field IN [m.business_unit, regulatory_domain, document_type, m.sensitivity_level,
                                    effective_date, expiration_date, owner_name, owner_email]
                IF trim(field, $SPACES) <> ''])::INT AS metadata_count
    FROM current_manifest m
    LEFT JOIN served_chunks c USING (document_id)
    LEFT JOIN current_vectors USING (chunk_id)
    GROUP BY ALL
)
SELECT *, (embedded_count / greatest(chunk_count, 1) + metadata_count / 8) / 2 AS coverage_score
FROM counted
