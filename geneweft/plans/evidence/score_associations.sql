-- uses: disease_closure
WITH scored AS (
    SELECT target.id AS target_id, disease.id AS own_id, sourceid, type,
           scores.association_score AS score
    FROM evidence
    WHERE target.id IS NOT NULL AND disease.id IS NOT NULL AND sourceid IS NOT NULL
      AND scores.association_score BETWEEN 0 AND 1
), support AS (
    SELECT *, own_id AS disease_id FROM scored
    UNION ALL
    SELECT scored.*, ancestor
    FROM scored JOIN disease_closure ON descendant = own_id AND ancestor != own_id
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY target_id, disease_id, kind, name ORDER BY score DESC) AS i
    FROM (UNPIVOT support ON sourceid, type INTO NAME kind VALUE name)
), sums AS (
    SELECT target_id, disease_id, kind, name, count(*) AS n, bool_or(own_id = disease_id) AS direct,
           sum(score / i / i) / (pi() * pi() / 6) AS score
    FROM ranked
    GROUP BY ALL
), ranked_sums AS (
    SELECT *, row_number() OVER (PARTITION BY target_id, disease_id, kind ORDER BY score DESC) AS i
    FROM sums
)
SELECT target_id, disease_id, bool_or(direct) AS is_direct,
       (sum(n) FILTER (kind = 'sourceid'))::BIGINT AS n_evidence,
       sum(score / i / i) FILTER (kind = 'sourceid') / (pi() * pi() / 6) AS overall,
       list({'name': name, 'score': score} ORDER BY name) FILTER (kind = 'sourceid') AS datasources,
       coalesce(list({'name': name, 'score': score} ORDER BY name) FILTER (kind = 'type'), [])
           AS datatypes
FROM ranked_sums
GROUP BY target_id, disease_id
