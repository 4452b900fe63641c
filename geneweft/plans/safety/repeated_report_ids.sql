SELECT safetyreportid, count(*) AS n_rows, count(DISTINCT safetyreportversion) AS n_versions,
       count(DISTINCT file_name) AS n_files
FROM adverse_reports
GROUP BY ALL
HAVING count(*) > 1
