-- uses: drug_reaction_signals
SELECT drug_id,
       row_number() OVER (PARTITION BY drug_id ORDER BY round(llr, 6) DESC, reaction)::INT AS rank,
       pref_name, reaction, a, llr
FROM drug_reaction_signals JOIN drugs ON drugs.id = drug_id
WHERE llr IS NOT NULL AND a * (c + d) > c * (a + b)
QUALIFY rank <= 10
