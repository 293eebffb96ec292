-- The centre point of each tract.
SELECT
    census_tract,
    CASE WHEN isfinite(intptlat) THEN intptlat END AS lat,
    CASE WHEN isfinite(intptlong) THEN intptlong END AS lon
FROM (
    SELECT
        geoid AS census_tract,
        TRY_CAST(regexp_extract(
            COLUMNS(['intptlat', 'intptlong']),
            '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
        ) AS DOUBLE)
    FROM tract_gazetteer
)
