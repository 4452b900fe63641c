"""Convert entity dumps (genes, diseases, drugs, expression, associations) to flat tables."""
