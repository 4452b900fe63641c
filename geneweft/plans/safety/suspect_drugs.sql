-- Each report row with each drug that one of its suspect entries stands for.
-- uses: report_rows, drug_name_dictionary
SELECT safetyreportid, seriousnessdeath, received, eligible, reactions, drug_id
FROM (SELECT *, unnest(suspect_names) AS drug_name FROM report_rows)
JOIN drug_name_dictionary USING (drug_name)
