SELECT stanza_id,
       [line[5:] FOR line IN lines IF starts_with(line, 'id: ')][1] AS go_id,
       [line[7:] FOR line IN lines IF starts_with(line, 'name: ')][1] AS name,
       [line[12:] FOR line IN lines IF starts_with(line, 'namespace: ')][1] AS namespace
FROM (SELECT stanza_id, string_split(stanza, chr(10)) AS lines FROM ontology_stanzas)
WHERE lines[1] = '[Term]' AND go_id IS NOT NULL AND NOT list_contains(lines, 'is_obsolete: true')
