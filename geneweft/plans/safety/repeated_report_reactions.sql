-- uses: report_rows
SELECT safetyreportid, file_name,
       list_sort(list_distinct([r FOR r, i IN reactions IF list_position(reactions, r) < i]))
           AS repeated
FROM report_rows
WHERE len(repeated) > 0
