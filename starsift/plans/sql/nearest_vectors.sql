WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64
      AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id,
           list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id
)
SELECT vec_id,
       row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, neighbour_id)::INTEGER AS place,
       neighbour_id, similarity
FROM pairs
QUALIFY place <= 10
