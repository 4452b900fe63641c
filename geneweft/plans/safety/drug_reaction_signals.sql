-- uses: report_drug_reactions
WITH counted AS (FROM report_drug_reactions),
cells AS (
    SELECT drug_id, reaction, n_drug, n_reaction, a, n_reaction - a AS b, n_drug - a AS c,
           (SELECT count(DISTINCT safetyreportid) FROM counted) - a - b - c AS d
    FROM (SELECT drug_id, reaction, count(DISTINCT safetyreportid) AS a FROM counted GROUP BY ALL)
    JOIN (SELECT drug_id, count(DISTINCT safetyreportid) AS n_drug FROM counted GROUP BY ALL)
        USING (drug_id)
    JOIN (SELECT reaction, count(DISTINCT safetyreportid) AS n_reaction FROM counted GROUP BY ALL)
        USING (reaction)
)
SELECT *, a * ln(a / (a + b)) AS aterm, c * ln(nullif(c, 0) / nullif(c + d, 0)) AS cterm,
       (a + c) * ln((a + c) / (a + b + c + d)) AS acterm, aterm + cterm - acterm AS llr
FROM cells
