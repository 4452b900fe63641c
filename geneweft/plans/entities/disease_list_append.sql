-- uses: disease_ids
SELECT code, list_concat(therapeutic_labels, [label]) AS search_labels,
       list_concat(path_codes, [[disease_id]]) AS search_paths
FROM disease_ids
