-- uses: linking_evidence
SELECT target_id, disease_id, count(*) AS n_evidence,
       coalesce(max(score) FILTER (sourceid = 'text-mining'), 0) AS ds__text_mining,
       coalesce(max(score) FILTER (sourceid = 'trial_registry'), 0) AS ds__trial_registry,
       coalesce(max(score) FILTER (sourceid = 'cohort_scan'), 0) AS ds__cohort_scan,
       coalesce(max(score) FILTER (sourceid = 'model_screen'), 0) AS ds__model_screen,
       coalesce(max(score) FILTER (sourceid = 'tissue_panel'), 0) AS ds__tissue_panel,
       coalesce(max(score) FILTER (sourceid = 'family_study'), 0) AS ds__family_study
FROM linking_evidence
GROUP BY ALL
