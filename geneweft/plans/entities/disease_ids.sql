-- Diseases with their id and the distinct ids on their paths.
SELECT *, split_part(rtrim(code, '/'), '/', -1) AS disease_id,
       list_sort(list_distinct(coalesce(flatten(path_codes), []))) AS ancestors
FROM diseases
