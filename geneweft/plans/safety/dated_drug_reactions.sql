-- The drug and reaction pairs of eligible report rows, with the date of the row.
-- uses: suspect_drugs
SELECT DISTINCT safetyreportid, drug_id, reaction, received
FROM (SELECT *, unnest(reactions) AS reaction FROM suspect_drugs WHERE eligible)
WHERE reaction IS NOT NULL
  AND NOT EXISTS (FROM blocked_reactions b WHERE lower(trim(b.reactions, ' ')) = reaction)
