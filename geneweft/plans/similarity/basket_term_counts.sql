-- uses: linking_evidence
SELECT disease_id AS basket, target_id AS item, count(*) AS tf FROM linking_evidence GROUP BY ALL
