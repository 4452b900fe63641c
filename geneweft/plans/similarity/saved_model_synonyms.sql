WITH known AS (
    SELECT item, vector::DOUBLE[] AS v FROM saved_model
    WHERE len(vector) = 300 AND len([x FOR x IN vector IF isfinite(x)]) = 300
      AND len([x FOR x IN vector IF x != 0]) > 0
), scored AS (
    SELECT a.item, b.item AS other, round(list_cosine_similarity(a.v, b.v), 9) AS similarity
    FROM known a JOIN known b ON a.item != b.item
    WHERE a.item IN (SELECT item FROM model_lookups)
), nearest AS (
    SELECT item,
           list({item: other, similarity: similarity} ORDER BY similarity DESC, other)[:100] AS found
    FROM scored GROUP BY item
)
SELECT lookup_id, item, coalesce(found, []) AS synonyms,
       coalesce(len(found), 0)::INTEGER AS n_synonyms
FROM model_lookups LEFT JOIN nearest USING (item)
