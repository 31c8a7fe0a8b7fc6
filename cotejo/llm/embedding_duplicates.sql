-- Every vector's links among all others of its label, and the least id that they lead to.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT one.vec_id, other.vec_id AS neighbour
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), NULL) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (vec_id) WHERE origin < neighbour
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
