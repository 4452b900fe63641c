-- uses: export_targets, export_diseases, export_expression, export_evidence
SELECT 'targets' AS dataset, count(*) AS n_rows, 15 AS n_columns FROM export_targets
UNION ALL SELECT 'diseases', count(*), 8 FROM export_diseases
UNION ALL SELECT 'expression', count(*), 6 FROM export_expression
UNION ALL SELECT 'evidences', count(*), 31 FROM export_evidence
