-- uses: expression_rows
WITH levels AS (
    SELECT gene, label, max(rna.level)::DOUBLE AS value,
           sqrt(sum(value * value) OVER (PARTITION BY gene)) AS norm
    FROM expression_rows
    WHERE label IS NOT NULL AND rna.level > 0
    GROUP BY gene, label
),
pairs AS (
    SELECT x.gene, y.gene AS neighbour, sum(x.value * y.value) / (x.norm * y.norm) AS cosine
    FROM levels x JOIN levels y USING (label)
    GROUP BY x.gene, y.gene, x.norm, y.norm
)
SELECT gene, row_number() OVER best_first::INTEGER AS rank, neighbour,
       coalesce(cosine, 0) AS similarity
FROM (SELECT DISTINCT gene FROM levels)
JOIN (SELECT DISTINCT gene AS neighbour FROM levels) ON gene != neighbour
LEFT JOIN pairs USING (gene, neighbour)
WINDOW best_first AS (PARTITION BY gene ORDER BY round(coalesce(cosine, 0), 9) DESC, neighbour)
QUALIFY rank <= 10
