WITH scores AS (
    SELECT id, unnest(range(6)) AS place,
           unnest(['text-mining', 'trial_registry', 'cohort_scan', 'model_screen', 'tissue_panel',
                   'family_study']) AS source,
           unnest([s."text-mining", s.trial_registry, s.cohort_scan, s.model_screen, s.tissue_panel,
                   s.family_study]) AS score
    FROM (SELECT id, harmonic_sum.datasources AS s FROM associations)
),
weighed AS (
    SELECT *, score * ln((count(*) OVER same + 1) / (count(*) FILTER (score > 0) OVER same + 1))
           AS weight
    FROM scores
    WINDOW same AS (PARTITION BY source)
)
SELECT id,
       coalesce(list(source ORDER BY weight DESC, place) FILTER (weight > 0), [])[1:3] AS sources
FROM weighed
GROUP BY id
