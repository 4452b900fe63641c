-- uses: export_network_adjacency
SELECT target__id, degree FROM export_network_adjacency
