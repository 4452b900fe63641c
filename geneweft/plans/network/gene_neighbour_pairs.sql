-- uses: gene_edges
SELECT DISTINCT src AS target_id, dst AS neighbour_id FROM gene_edges
