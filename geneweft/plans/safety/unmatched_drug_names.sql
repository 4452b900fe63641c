-- uses: report_rows, drug_name_dictionary
WITH entries AS (
    SELECT safetyreportid, lower(d.medicinalproduct) AS product,
           [lower(name) FOR name IN list_concat([d.medicinalproduct], d.openfda.generic_name,
               d.openfda.brand_name, d.openfda.substance_name)] AS names
    FROM (SELECT safetyreportid, unnest(suspects) AS d FROM report_rows)
)
SELECT product, count(*) AS n_entries, count(DISTINCT safetyreportid) AS n_reports
FROM entries
WHERE product IS NOT NULL
  AND list_has_any((SELECT list(drug_name) FROM drug_name_dictionary), names) IS NOT TRUE
GROUP BY product
