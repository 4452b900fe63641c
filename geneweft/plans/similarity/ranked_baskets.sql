WITH triples AS (
    SELECT a.target.id AS subject, a.disease.id AS object, harmonic_sum.overall AS score
    FROM associations a
    WHERE subject IS NOT NULL AND object IS NOT NULL AND score IS NOT NULL
),
weighed AS (
    SELECT object, subject,
           score * count(*) OVER (PARTITION BY subject, object) * ln(
               (count(DISTINCT object) OVER () + 1)
               / (count(DISTINCT object) OVER (PARTITION BY subject) + 1)) AS weight
    FROM triples
)
SELECT object, list(subject ORDER BY weight DESC, subject) AS subjects,
       count(*)::INTEGER AS n_subjects, max(weight) AS top_weight
FROM weighed
GROUP BY object
