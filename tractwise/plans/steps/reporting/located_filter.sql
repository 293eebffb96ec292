-- uses: centroid_left_join
SELECT * FROM centroid_left_join WHERE lat IS NOT NULL AND lon IS NOT NULL
