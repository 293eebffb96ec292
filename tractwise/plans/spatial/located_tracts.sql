-- The tracts with valid coordinates.
-- uses: centroids
SELECT * FROM centroids WHERE abs(lat) <= 90 AND abs(lon) <= 180
