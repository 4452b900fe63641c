-- Every upward path from every process that repeats no term, those without links included.
-- uses: process_terms, ontology_links
WITH RECURSIVE walks(go_id, path) AS (
    SELECT go_id, [go_id] FROM process_terms
    UNION ALL
    SELECT go_id, path || [parent]
    FROM walks JOIN ontology_links ON child = path[-1]
    WHERE in_process_graph AND NOT list_contains(path, parent)
)
SELECT go_id, path, (len(path) - 1)::INTEGER AS n_links FROM walks
