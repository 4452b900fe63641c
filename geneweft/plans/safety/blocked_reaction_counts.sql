-- uses: report_rows
WITH terms AS (
    SELECT lower(trim(reactions, ' ')) AS term, count(*) AS n_lines
    FROM blocked_reactions
    GROUP BY ALL
)
SELECT term, n_lines, count(DISTINCT safetyreportid) AS n_reports
FROM terms
LEFT JOIN (SELECT safetyreportid, unnest(reactions) AS term FROM report_rows) USING (term)
WHERE term != ''
GROUP BY ALL
