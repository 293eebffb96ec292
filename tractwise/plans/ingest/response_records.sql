-- Every record of every good response, typed. The tract id is null if a part of it is missing.
-- uses: checked_responses
WITH records AS (
    SELECT
        response_id, fetched_at, state_abbr, is_loaded, len(grid[1]) AS width,
        map_from_entries([
            (name, len(grid[1]) + 1 - list_position(list_reverse(grid[1]), name))
            FOR name IN list_distinct(grid[1])
        ]) AS last_places,
        unnest(grid[2:]) AS cells,
        generate_subscripts(grid[2:], 1) AS record_number
    FROM checked_responses
    WHERE verdict = 'good'
),
named AS (
    SELECT
        response_id, fetched_at, record_number, is_loaded, len(cells) - width AS surplus,
        state_abbr,
        nullif(cells[last_places['NAME']], '') AS name,
        nullif(cells[last_places['state']], '') AS state,
        nullif(cells[last_places['county']], '') AS county,
        nullif(cells[last_places['tract']], '') AS tract,
        cells[last_places['B01003_001E']] AS b01003_001e,
        cells[last_places['B19013_001E']] AS b19013_001e,
        cells[last_places['B25077_001E']] AS b25077_001e,
        cells[last_places['B02001_001E']] AS b02001_001e,
        cells[last_places['B02001_002E']] AS b02001_002e,
        cells[last_places['B02001_003E']] AS b02001_003e,
        cells[last_places['B03003_001E']] AS b03003_001e,
        cells[last_places['B03003_003E']] AS b03003_003e
    FROM records
)
SELECT
    state || county || tract AS census_tract, state_abbr, name, state, county, tract,
    TRY_CAST(regexp_extract(COLUMNS('^b[0-9]'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT),
    response_id, fetched_at, record_number, is_loaded, surplus
FROM named
