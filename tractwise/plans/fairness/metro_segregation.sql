-- uses: purchases, metros, staged_demographics
WITH rates AS (
    SELECT short_name, census_tract, avg(is_denied::INT) AS denial_rate
    FROM purchases JOIN metros USING (msa_md)
    GROUP BY short_name, census_tract
), residents AS (
    SELECT
        short_name, denial_rate, total_population::DOUBLE AS people,
        unnest(['white_alone', 'black_alone', 'hispanic_latino']) AS resident_group,
        unnest([white_alone, black_alone, hispanic_latino])::DOUBLE AS members
    FROM rates JOIN staged_demographics USING (census_tract)
), shares AS (
    SELECT
        *,
        members / nullif(sum(members) OVER metro, 0) AS of_members,
        (people - members) / nullif(sum(people - members) OVER metro, 0) AS of_others
    FROM residents
    WHERE members BETWEEN 0 AND people
    WINDOW metro AS (PARTITION BY short_name, resident_group)
)
SELECT
    short_name, resident_group, count(*) AS tract_count,
    sum(members) / sum(people) AS resident_share,
    sum(abs(of_members - of_others)) / 2 AS dissimilarity,
    sum(of_members * members / people) AS isolation,
    sum(of_members * denial_rate) AS home_tract_denial_rate
FROM shares
GROUP BY short_name, resident_group
