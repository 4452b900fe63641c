SELECT drug_id, drug_name, count(*) OVER (PARTITION BY drug_name) AS n_drugs
FROM (
    SELECT DISTINCT id AS drug_id, lower(name) AS drug_name
    FROM (SELECT id, unnest(list_concat([pref_name], synonyms, trade_names)) AS name FROM drugs)
    WHERE name IS NOT NULL
)
