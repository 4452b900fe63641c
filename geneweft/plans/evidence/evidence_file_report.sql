WITH lines AS (
    SELECT file_name, broken_line IS NULL AS whole,
           [nullif(v, 'null') FOR v IN [f.target, f.disease, f.study, f.variant, f.drug]] AS fields
    FROM (SELECT *, unique_association_fields AS f FROM evidence)
),
compared AS (
    SELECT *, count(*) OVER same AS copies, count(DISTINCT file_name) OVER same AS files
    FROM lines
    WINDOW same AS (PARTITION BY whole, fields)
)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT whole) AS n_malformed,
       count(*) FILTER (whole AND copies = 1) AS n_uniques,
       count(*) FILTER (whole AND copies > 1) AS n_duplicates,
       count(*) FILTER (whole AND files > 1) AS n_cross_file
FROM compared
GROUP BY file_name
