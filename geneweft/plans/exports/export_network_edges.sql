WITH owners AS (SELECT *, unnest(uniprot_accessions) AS accession FROM genes)
SELECT x.accession AS a, y.accession AS b, mi_score AS score,
       x.id AS a_id, x.approved_symbol AS a_symbol, x.hgnc_id AS a_hgnc_id,
       y.id AS b_id, y.approved_symbol AS b_symbol, y.hgnc_id AS b_hgnc_id
FROM interactions
JOIN owners x ON x.accession = interactora_uniprot_name
JOIN owners y ON y.accession = interactorb_uniprot_name
