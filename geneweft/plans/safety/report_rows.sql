-- Report rows with their date, eligibility, lower-cased reactions and suspect entries.
SELECT *,
       CASE WHEN regexp_full_match(receivedate, '[0-9]{8}') AND receivedate >= '0001'
            THEN try_strptime(receivedate, '%Y%m%d')::DATE END AS received,
       safetyreportid IS NOT NULL AND primarysource.qualification IN ('1', '2', '3')
           AND coalesce(seriousnessdeath, '0') = '0' AS eligible,
       [lower(r.reactionmeddrapt) FOR r IN patient.reaction] AS reactions,
       [d FOR d IN patient.drug IF d.drugcharacterization = '1'] AS suspects,
       [lower(name) FOR name IN flatten([
           list_concat([d.medicinalproduct], d.openfda.generic_name, d.openfda.brand_name,
                       d.openfda.substance_name) FOR d IN suspects])] AS suspect_names
FROM adverse_reports
