WITH postings AS (
    SELECT chunk_id, term, len(terms) AS size, count(*) AS f
    FROM served_chunks, unnest(terms) AS u(term)
    GROUP BY ALL
)
SELECT chunk_id, term, count(*) OVER (PARTITION BY term) AS n,
       ln(1 + ((SELECT count(*) FROM served_chunks) - n + 0.5) / (n + 0.5)) * 2.2 * f
       / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(terms)) FROM served_chunks))) AS weight
FROM postings
