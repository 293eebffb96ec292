-- uses: map_points
SELECT
    short_name, cells_per_degree,
    floor(lat * cells_per_degree)::BIGINT AS cell_y,
    floor(lon * cells_per_degree)::BIGINT AS cell_x,
    count(*) AS point_count,
    sum(total_applications)::BIGINT AS applications,
    weighted_avg(opportunity_score, total_applications) AS weighted_score,
    max(opportunity_score) AS max_score,
    first(census_tract ORDER BY opportunity_score DESC, census_tract) AS best_tract
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM map_points)
GROUP BY short_name, cells_per_degree, cell_y, cell_x
