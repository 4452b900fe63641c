-- uses: process_terms, ontology_paths_to_root
WITH trimmed AS (
    SELECT go_id, [term FOR term, i IN path IF i <= len(path) - 3] AS cut
    FROM ontology_paths_to_root
),
members AS (
    SELECT go_id, term, min(place) AS place
    FROM (SELECT go_id, unnest(cut) AS term, generate_subscripts(cut, 1) AS place FROM trimmed)
    GROUP BY ALL
)
SELECT go_id, go_term, coalesce(paths, []) AS go_paths, coalesce(terms, []) AS go_set
FROM process_terms
LEFT JOIN (SELECT go_id, list(cut ORDER BY cut) AS paths FROM trimmed GROUP BY ALL) USING (go_id)
LEFT JOIN (SELECT go_id, list(term ORDER BY place, term) AS terms FROM members GROUP BY ALL)
    USING (go_id)
