-- uses: export_network_adjacency
SELECT id AS target__id, biotype, approved_symbol, approved_name, hgnc_id, uniprot_accessions,
       [g.id FOR g IN go] AS go__id, [g.value.term FOR g IN go] AS go__value__term,
       _private.facets."pathway-codes" AS pathway_codes,
       tractability."small-molecule".score AS small_molecule__score,
       tractability."small-molecule".buckets AS small_molecule__buckets,
       tractability.antibody.score AS antibody__score,
       tractability.antibody.buckets AS antibody__buckets,
       degree, list_concat([id], [n FOR n IN neighbours IF n != id]) AS nodes
FROM genes LEFT JOIN export_network_adjacency a ON a.target__id = id
