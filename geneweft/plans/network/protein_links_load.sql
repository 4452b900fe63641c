SELECT line_id, nullif(f[1], '') AS protein1, nullif(f[2], '') AS protein2,
       n[3] AS neighborhood, n[4] AS fusion, n[5] AS cooccurence, n[6] AS coexpression,
       n[7] AS experimental, n[8] AS database, n[9] AS textmining, n[10] AS combined_score
FROM (
    SELECT line_id, string_split(line, ' ') AS f,
           [CASE WHEN regexp_full_match(x, '[0-9]{1,9}') THEN x::INTEGER END FOR x IN f] AS n
    FROM protein_lines
    WHERE file_name = 'links.txt'
)
WHERE len(f) = 10 AND f[1] != 'protein1'
