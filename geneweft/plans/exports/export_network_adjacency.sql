-- uses: gene_edges
SELECT src AS target__id, list_sort(list(DISTINCT dst)) AS neighbours, count(DISTINCT dst) AS degree
FROM gene_edges
GROUP BY src
