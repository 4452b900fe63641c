-- uses: report_drug_reactions
WITH counted AS (
    SELECT safetyreportid AS id, x.drug_id AS drug_a, y.drug_id AS drug_b, reaction
    FROM report_drug_reactions x JOIN report_drug_reactions y USING (safetyreportid, reaction)
    WHERE x.drug_id < y.drug_id
),
cells AS (
    SELECT *, (SELECT count(DISTINCT id) FROM counted) AS total
    FROM (SELECT drug_a, drug_b, reaction, count(*) AS a FROM counted GROUP BY ALL)
    JOIN (SELECT drug_a, drug_b, count(DISTINCT id) AS n_pair FROM counted GROUP BY ALL)
        USING (drug_a, drug_b)
    JOIN (SELECT reaction, count(DISTINCT id) AS n_reaction FROM counted GROUP BY ALL)
        USING (reaction)
)
SELECT drug_a, drug_b, reaction, a, n_pair, n_reaction,
       a * ln(a / n_reaction)
           + (n_pair - a) * ln(nullif(n_pair - a, 0) / nullif(total - n_reaction, 0))
           - n_pair * ln(n_pair / total) AS llr
FROM cells
WHERE a >= 3
