-- uses: ontology_terms, process_terms
WITH lines AS (
    SELECT go_id AS child, line, [word FOR word IN string_split(line, ' ') IF word != ''] AS words
    FROM (
        SELECT go_id, unnest(string_split(stanza, chr(10))) AS line
        FROM ontology_terms JOIN ontology_stanzas USING (stanza_id)
    )
),
links AS (
    SELECT child, words[2] AS parent, 'is_a' AS relation FROM lines WHERE line ^@ 'is_a: '
    UNION
    SELECT child, words[3], words[2] FROM lines WHERE line ^@ 'relationship: '
)
SELECT *, relation = 'is_a' AND child IN (SELECT go_id FROM process_terms)
          AND parent IN (SELECT go_id FROM process_terms) AS in_process_graph
FROM links
WHERE parent IS NOT NULL
