-- uses: tract_distances, tract_figures
SELECT
    m.census_tract, m.msa_md,
    row_number() OVER (PARTITION BY m.census_tract, m.msa_md ORDER BY km, other_tract)::INT
        AS list_position,
    other_tract AS comparison_tract, km AS distance_km, m.denial_rate, m.collateral_denial_pct,
    w.denial_rate AS comparison_denial_rate, w.collateral_denial_pct AS comparison_collateral_pct
FROM tract_figures AS m
JOIN tract_distances AS d ON d.census_tract = m.census_tract
JOIN tract_figures AS w ON w.census_tract = other_tract AND w.msa_md = m.msa_md
WHERE m.minority_pct > 0.5 AND w.minority_pct <= 0.5
QUALIFY list_position <= 3
