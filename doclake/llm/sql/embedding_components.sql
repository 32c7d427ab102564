-- The cosine of all pairs of sound vectors, and the closure of the links.
WITH RECURSIVE sound AS (
  SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
  SELECT a.vec_id AS one, b.vec_id AS other FROM sound a JOIN sound b ON len(a.v) = len(b.v)
  WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95
), reached(vec_id, target) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION SELECT vec_id, other FROM reached JOIN links ON one = target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(target) AS component_id, vec_id = min(target) AS kept
FROM reached GROUP BY vec_id
