-- uses: process_paths
SELECT * FROM process_paths WHERE n_links > 0 AND path[-1] = 'GO:0008150'
