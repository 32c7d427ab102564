SELECT DISTINCT *,
       len([x FOR x IN embedding_vector IF x IS NULL OR NOT isfinite(x)]) = 0 AS is_finite,
       coalesce(is_finite AND len([x FOR x IN embedding_vector IF x <> 0]) > 0, false) AS is_sound,
       CASE WHEN is_finite THEN sqrt(coalesce(list_sum([x * x FOR x IN embedding_vector]), 0)) END
           AS vector_norm
FROM chunk_vectors
QUALIFY indexed_ts = max(indexed_ts) OVER (PARTITION BY chunk_id)
