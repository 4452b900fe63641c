WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x != 0]) > 0
),
pairs AS (
    SELECT x.vec_id, y.vec_id AS neighbour_id, list_cosine_similarity(x.v, y.v) AS similarity
    FROM usable x JOIN usable y ON x.vec_id != y.vec_id
)
SELECT vec_id, row_number() OVER best_first::INTEGER AS rank, neighbour_id, similarity
FROM pairs
WINDOW best_first AS (PARTITION BY vec_id ORDER BY round(similarity, 9) DESC, neighbour_id)
QUALIFY rank <= 20
