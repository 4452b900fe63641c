-- uses: report_rows, drug_name_dictionary
WITH tests AS (
    SELECT safetyreportid, [
        true,
        safetyreportid IS NOT NULL,
        primarysource.qualification IN ('1', '2', '3'),
        coalesce(seriousnessdeath, '0') = '0',
        len(suspects) > 0,
        NOT list_has_all(
            (SELECT coalesce(list(lower(trim(reactions, ' '))), []) FROM blocked_reactions),
            list_distinct(reactions)),
        list_has_any((SELECT list(drug_name) FROM drug_name_dictionary), suspect_names)
    ] AS passed
    FROM report_rows
),
stages(stage, name) AS (
    VALUES (1, 'all'), (2, 'has_id'), (3, 'qualified'), (4, 'not_fatal'), (5, 'has_suspect'),
           (6, 'has_reaction'), (7, 'matched')
),
reached AS (
    SELECT safetyreportid, coalesce(list_position([p IS TRUE FOR p IN passed], false), 8) AS failed
    FROM tests
)
SELECT stage, name, count(failed) AS n_rows, count(DISTINCT safetyreportid) AS n_reports
FROM stages LEFT JOIN reached ON stage < failed
GROUP BY ALL
