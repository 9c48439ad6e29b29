-- Each song's longest run of consecutive chart weeks per chart; the earliest among equally long runs.
WITH e AS (
    SELECT 'billboard' AS source, NULL::VARCHAR AS country_code, basedt, music_name, music_rank, artist_name FROM billboard_chart
    UNION ALL SELECT 'bugs', NULL, basedt, music_name, music_rank, artist_name FROM bugs_chart
    UNION ALL SELECT 'genie', NULL, basedt, music_name, music_rank, artist_name FROM genie_chart
    UNION ALL SELECT 'spotify', country_code, basedt, music_name, music_rank, artist_name FROM spotify_chart
), w AS (
    SELECT DISTINCT source, country_code, music_name, artist_name, CAST(try_strptime(basedt, '%Y%m%d') AS DATE) AS week
    FROM e WHERE music_rank IS NOT NULL AND regexp_full_match(basedt, '[0-9]{8}') AND try_strptime(basedt, '%Y%m%d') IS NOT NULL
), runs AS (
    SELECT source, country_code, music_name, artist_name, min(week) AS s, count(*) AS n
    FROM (SELECT *, week - INTERVAL (7 * row_number() OVER (PARTITION BY source, country_code, music_name, artist_name ORDER BY week)) DAY AS grp FROM w)
    GROUP BY source, country_code, music_name, artist_name, grp
)
SELECT source, country_code, music_name, artist_name, CAST(n AS BIGINT) AS longest_run, strftime(s, '%Y%m%d') AS run_start
FROM (SELECT *, row_number() OVER (PARTITION BY source, country_code, music_name, artist_name ORDER BY n DESC, s) AS rn FROM runs)
WHERE rn = 1
