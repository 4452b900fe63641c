-- uses: report_rows, dated_drug_reactions
WITH years AS (SELECT DISTINCT year(received)::INTEGER AS year FROM report_rows),
counted AS (
    SELECT year, drug_id, reaction, safetyreportid AS id
    FROM dated_drug_reactions JOIN years ON year(received) <= years.year
)
SELECT year, drug_id, reaction, a, n_drug, n_reaction, n_reports,
       a * ln(a / n_reaction)
           + (n_drug - a) * ln(nullif(n_drug - a, 0) / nullif(n_reports - n_reaction, 0))
           - n_drug * ln(n_drug / n_reports) AS llr
FROM (SELECT year, drug_id, reaction, count(DISTINCT id) AS a FROM counted GROUP BY ALL)
JOIN (SELECT year, drug_id, count(DISTINCT id) AS n_drug FROM counted GROUP BY ALL)
    USING (year, drug_id)
JOIN (SELECT year, reaction, count(DISTINCT id) AS n_reaction FROM counted GROUP BY ALL)
    USING (year, reaction)
JOIN (SELECT year, count(DISTINCT id) AS n_reports FROM counted GROUP BY ALL) USING (year)
