WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64 AND list_bool_or([x <> 0 FOR x IN embedding])
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, cosine
FROM (SELECT a.vec_id, b.vec_id AS neighbour_id, list_cosine_similarity(a.v, b.v) AS cosine
      FROM usable a JOIN usable b ON a.vec_id <> b.vec_id)
QUALIFY neighbour_rank <= 20
