-- Every resolved interaction in both directions.
-- uses: export_network_edges
SELECT a_id AS src, b_id AS dst, score FROM export_network_edges
UNION
SELECT b_id, a_id, score FROM export_network_edges
