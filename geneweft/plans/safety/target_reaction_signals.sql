-- uses: report_drug_reactions, drug_target_pairs
WITH counted AS (FROM report_drug_reactions JOIN drug_target_pairs USING (drug_id)),
cells AS (
    SELECT target_id, reaction, n_target, n_reaction, a, n_reaction - a AS b, n_target - a AS c,
           (SELECT count(DISTINCT safetyreportid) FROM counted) - a - b - c AS d
    FROM (SELECT target_id, reaction, count(DISTINCT safetyreportid) AS a FROM counted GROUP BY ALL)
    JOIN (SELECT target_id, count(DISTINCT safetyreportid) AS n_target FROM counted GROUP BY ALL)
        USING (target_id)
    JOIN (SELECT reaction, count(DISTINCT safetyreportid) AS n_reaction FROM counted GROUP BY ALL)
        USING (reaction)
)
SELECT *, a * ln(a / (a + b)) AS aterm, c * ln(nullif(c, 0) / nullif(c + d, 0)) AS cterm,
       (a + c) * ln((a + c) / (a + b + c + d)) AS acterm, aterm + cterm - acterm AS llr
FROM cells
