-- uses: disease_ids
WITH known AS (
    SELECT (SELECT list(id) FROM genes) AS gene_ids,
           (SELECT flatten(list(uniprot_accessions)) FROM genes) AS accessions,
           (SELECT list(disease_id) FROM disease_ids) AS disease_list,
           (SELECT list(id) FROM drugs) AS drug_ids
),
checks(reference, named, allowed) AS (
    SELECT 'evidence.target.id', (SELECT list(e.target.id) FROM evidence e), gene_ids FROM known
    UNION ALL
    SELECT 'evidence.disease.id', (SELECT list(e.disease.id) FROM evidence e), disease_list
    FROM known
    UNION ALL
    SELECT 'evidence.drug.id', (SELECT list(e.drug.id) FROM evidence e), drug_ids FROM known
    UNION ALL
    SELECT 'associations.target.id', (SELECT list(a.target.id) FROM associations a), gene_ids
    FROM known
    UNION ALL
    SELECT 'associations.disease.id', (SELECT list(a.disease.id) FROM associations a), disease_list
    FROM known
    UNION ALL
    SELECT 'gene_expression.gene', (SELECT list(gene) FROM gene_expression), gene_ids FROM known
    UNION ALL
    SELECT 'interactions.interactora_uniprot_name',
           (SELECT list(interactora_uniprot_name) FROM interactions), accessions FROM known
    UNION ALL
    SELECT 'interactions.interactorb_uniprot_name',
           (SELECT list(interactorb_uniprot_name) FROM interactions), accessions FROM known
),
judged AS (
    SELECT reference, coalesce(named, []) AS ids,
           [v FOR v IN ids IF v IS NOT NULL AND list_contains(allowed, v) IS NOT TRUE] AS dangling
    FROM checks
)
SELECT reference, len(ids) AS n_rows, len(ids) - list_count(ids) AS n_null,
       len(dangling) AS n_dangling, len(list_distinct(dangling)) AS n_dangling_values
FROM judged
