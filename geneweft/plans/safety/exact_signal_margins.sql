-- uses: report_drug_reactions
SELECT 'total' AS kind, 'all' AS name, count(DISTINCT safetyreportid) AS n_reports
FROM report_drug_reactions
UNION ALL
SELECT 'drug', drug_id, count(DISTINCT safetyreportid) FROM report_drug_reactions GROUP BY 2
UNION ALL
SELECT 'reaction', reaction, count(DISTINCT safetyreportid) FROM report_drug_reactions GROUP BY 2
