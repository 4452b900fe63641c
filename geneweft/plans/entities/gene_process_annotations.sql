SELECT id, biotype, approved_symbol AS symbol, approved_name AS name,
       entry.id AS go_id, entry.value.term AS go_term
FROM (SELECT *, unnest(go) AS entry FROM genes)
WHERE starts_with(entry.value.term, 'P:')
