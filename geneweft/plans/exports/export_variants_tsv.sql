SELECT chr_id, position, ref_allele, alt_allele, cadd.raw, cadd.scaled, af.pop_a, af.pop_b
FROM genome_variants
WHERE regexp_full_match(chr_id, '[1-9]|1[0-9]|2[0-2]|X|Y|MT')
