-- uses: tract_distances, tract_figures, metros
WITH RECURSIVE demand AS MATERIALIZED (
    SELECT short_name, census_tract, sum(collateral_denials) AS demand
    FROM tract_figures
    JOIN metros USING (msa_md)
    GROUP BY ALL
),
reach AS MATERIALIZED (
    SELECT site.short_name, site.census_tract AS site, other_tract, served.demand
    FROM demand AS site
    JOIN tract_distances AS d ON d.census_tract = site.census_tract
    JOIN demand AS served
        ON served.census_tract = other_tract AND served.short_name = site.short_name
    WHERE km <= 3
),
choices (short_name, round_number, census_tract, demand_gained, covered) AS (
    SELECT DISTINCT short_name, 0, '', 0::BIGINT, []::VARCHAR[] FROM reach
    UNION ALL
    SELECT
        short_name, round_number + 1, site, sum(demand)::BIGINT AS gain,
        covered || list(other_tract)
    FROM choices
    JOIN reach USING (short_name)
    WHERE round_number < 5 AND NOT list_contains(covered, other_tract)
    GROUP BY short_name, round_number, covered, site
    HAVING gain > 0
    QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY gain DESC, site) = 1
)
SELECT
    short_name, round_number, census_tract, demand_gained,
    sum(demand_gained) OVER (PARTITION BY short_name ORDER BY round_number)::BIGINT
        AS demand_covered
FROM choices
WHERE round_number > 0
