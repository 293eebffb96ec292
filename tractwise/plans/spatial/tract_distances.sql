-- Every ordered pair of located tracts up to 10 km apart, which is under 0.1 degrees of latitude.
-- uses: located_tracts
SELECT
    a.census_tract, b.census_tract AS other_tract,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS km
FROM located_tracts AS a
JOIN located_tracts AS b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
WHERE km <= 10
