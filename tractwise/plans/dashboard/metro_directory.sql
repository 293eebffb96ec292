-- uses: metros
SELECT
    short_name, msa_md,
    row_number() OVER (ORDER BY short_name, msa_md)::INT AS pair_position,
    dense_rank() OVER (ORDER BY short_name)::INT AS metro_position,
    short_name = min(short_name) OVER () AS is_default,
    (
        SELECT string_agg(same.msa_md, ',' ORDER BY same.msa_md)
        FROM metros AS same
        WHERE same.short_name = metros.short_name
    ) AS metro_markets
FROM metros
