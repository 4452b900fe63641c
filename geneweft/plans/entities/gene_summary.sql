SELECT id, biotype, approved_symbol AS symbol, approved_name AS name, go FROM genes
