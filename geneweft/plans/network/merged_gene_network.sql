-- uses: export_network_edges, protein_neighbourhoods
SELECT least(x, y) AS symbol_a, greatest(x, y) AS symbol_b, bool_or(reported) AS in_interactions,
       bool_or(NOT reported) AS in_links, max(score) AS best_mi_score
FROM (
    SELECT a_symbol AS x, b_symbol AS y, true AS reported, score FROM export_network_edges
    UNION ALL
    SELECT symbol, unnest(nodes), false, NULL FROM protein_neighbourhoods
)
WHERE x != y
GROUP BY ALL
