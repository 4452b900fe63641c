-- uses: dated_drug_reactions
SELECT DISTINCT safetyreportid, drug_id, reaction FROM dated_drug_reactions
