SELECT is_direct,
       harmonic_sum.overall AS harmonic_sum__overall,
       harmonic_sum.datasources."text-mining" AS harmonic_sum__datasources__text_mining,
       harmonic_sum.datasources.trial_registry AS harmonic_sum__datasources__trial_registry,
       harmonic_sum.datasources.cohort_scan AS harmonic_sum__datasources__cohort_scan,
       harmonic_sum.datasources.model_screen AS harmonic_sum__datasources__model_screen,
       harmonic_sum.datasources.tissue_panel AS harmonic_sum__datasources__tissue_panel,
       harmonic_sum.datasources.family_study AS harmonic_sum__datasources__family_study,
       harmonic_sum.datatypes.literature AS harmonic_sum__datatypes__literature,
       harmonic_sum.datatypes.known_drug AS harmonic_sum__datatypes__known_drug,
       harmonic_sum.datatypes.genetic_association AS harmonic_sum__datatypes__genetic_association,
       harmonic_sum.datatypes.animal_model AS harmonic_sum__datatypes__animal_model,
       harmonic_sum.datatypes.rna_expression AS harmonic_sum__datatypes__rna_expression,
       a.target.id AS target__id,
       a.target.gene_info.symbol AS target__gene_info__symbol,
       a.disease.id AS disease__id,
       a.disease.efo_info.label AS disease__efo_info__label,
       harmonic_sum.overall AS score,
       a.target.gene_info.symbol AS target_name,
       a.disease.efo_info.label AS disease_name,
       harmonic_sum.datasources."text-mining" AS score_datasource__text_mining,
       harmonic_sum.datasources.trial_registry AS score_datasource__trial_registry,
       harmonic_sum.datasources.cohort_scan AS score_datasource__cohort_scan,
       harmonic_sum.datasources.model_screen AS score_datasource__model_screen,
       harmonic_sum.datasources.tissue_panel AS score_datasource__tissue_panel,
       harmonic_sum.datasources.family_study AS score_datasource__family_study,
       harmonic_sum.datatypes.literature AS score_datatype__literature,
       harmonic_sum.datatypes.known_drug AS score_datatype__known_drug,
       harmonic_sum.datatypes.genetic_association AS score_datatype__genetic_association,
       harmonic_sum.datatypes.animal_model AS score_datatype__animal_model,
       harmonic_sum.datatypes.rna_expression AS score_datatype__rna_expression
FROM associations a
