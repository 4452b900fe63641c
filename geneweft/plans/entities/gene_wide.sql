SELECT id AS target__id, biotype, approved_symbol, approved_name, hgnc_id, uniprot_accessions, go,
       _private.facets."pathway-codes" AS "pathway-codes",
       tractability."small-molecule" AS "small-molecule", tractability.antibody AS antibody
FROM genes
