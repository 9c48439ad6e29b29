WITH entries AS (
    SELECT 'billboard' AS source, NULL AS country_code, basedt, music_name, artist_name, music_rank FROM billboard_chart
    UNION ALL SELECT 'bugs', NULL, basedt, music_name, artist_name, music_rank FROM bugs_chart
    UNION ALL SELECT 'genie', NULL, basedt, music_name, artist_name, music_rank FROM genie_chart
    UNION ALL SELECT 'spotify', country_code, basedt, music_name, artist_name, music_rank FROM spotify_chart),
dated AS (
    SELECT *, strptime(basedt, '%Y%m%d')::DATE AS day FROM entries
    WHERE music_rank IS NOT NULL AND regexp_full_match(basedt, '[0-9]{8}') AND try_strptime(basedt, '%Y%m%d') IS NOT NULL),
songs AS (SELECT source, country_code, music_name, artist_name, min(day) AS a, max(day) AS z FROM dated GROUP BY ALL),
stays AS (
    SELECT source, country_code, (z - a) // 7 + 1 AS stay, z < max(z) OVER chart AS has_left, a > min(a) OVER chart AS is_new
    FROM songs WINDOW chart AS (PARTITION BY source, country_code)),
weeks AS (
    SELECT source, country_code, unnest(range(1, max(stay) + 1)) AS week_no FROM stays WHERE is_new GROUP BY source, country_code),
risks AS (
    SELECT w.source, w.country_code, w.week_no, count(*) AS at_risk, count(*) FILTER (s.stay = w.week_no AND s.has_left) AS departed
    FROM weeks w JOIN stays s
      ON s.source = w.source AND s.country_code IS NOT DISTINCT FROM w.country_code AND s.is_new AND s.stay >= w.week_no
    GROUP BY ALL)
SELECT source, country_code, week_no::INT AS week_no, at_risk, departed,
       product(1 - departed / at_risk) OVER (PARTITION BY source, country_code ORDER BY week_no) AS survival
FROM risks
