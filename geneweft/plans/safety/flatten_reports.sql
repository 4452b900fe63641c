SELECT safetyreportid, safetyreportversion, serious, seriousnessdeath, receivedate,
       primarysource.qualification AS primarysource__qualification,
       [r.reactionmeddrapt FOR r IN patient.reaction] AS patient__reaction__reactionmeddrapt,
       [d.medicinalproduct FOR d IN patient.drug] AS patient__drug__medicinalproduct,
       [d.drugcharacterization FOR d IN patient.drug] AS patient__drug__drugcharacterization,
       to_json([d.openfda.generic_name FOR d IN patient.drug])::VARCHAR
           AS patient__drug__openfda__generic_name_j,
       to_json([d.openfda.brand_name FOR d IN patient.drug])::VARCHAR
           AS patient__drug__openfda__brand_name_j,
       to_json([d.openfda.substance_name FOR d IN patient.drug])::VARCHAR
           AS patient__drug__openfda__substance_name_j,
       file_name
FROM adverse_reports
