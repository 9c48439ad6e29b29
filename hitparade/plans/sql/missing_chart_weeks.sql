-- Mondays strictly between a chart's first and last valid week on which it stored no row.
WITH e AS (
    SELECT 'billboard' AS source, NULL::VARCHAR AS country_code, basedt FROM billboard_chart
    UNION ALL SELECT 'bugs', NULL, basedt FROM bugs_chart
    UNION ALL SELECT 'genie', NULL, basedt FROM genie_chart
    UNION ALL SELECT 'spotify', country_code, basedt FROM spotify_chart
), d AS (
    SELECT DISTINCT source, country_code, CAST(try_strptime(basedt, '%Y%m%d') AS DATE) AS day
    FROM e WHERE regexp_full_match(basedt, '[0-9]{8}') AND try_strptime(basedt, '%Y%m%d') IS NOT NULL
), b AS (
    SELECT source, country_code, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1, 2
), m AS (
    SELECT source, country_code, CAST(unnest(generate_series(lo + INTERVAL 1 DAY, hi - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
    FROM b WHERE hi - lo > 1
)
SELECT m.source, m.country_code, strftime(m.day, '%Y%m%d') AS basedt
FROM m
WHERE dayofweek(m.day) = 1
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.source = m.source AND d.country_code IS NOT DISTINCT FROM m.country_code AND d.day = m.day)
