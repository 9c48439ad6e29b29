-- Maximal runs of consecutive weeks (7 days apart) at rank 1 per chart and song.
WITH e AS (
    SELECT 'billboard' AS source, NULL::VARCHAR AS country_code, basedt, music_name, music_rank, artist_name FROM billboard_chart
    UNION ALL SELECT 'bugs', NULL, basedt, music_name, music_rank, artist_name FROM bugs_chart
    UNION ALL SELECT 'genie', NULL, basedt, music_name, music_rank, artist_name FROM genie_chart
    UNION ALL SELECT 'spotify', country_code, basedt, music_name, music_rank, artist_name FROM spotify_chart
), w AS (
    SELECT DISTINCT source, country_code, music_name, artist_name, CAST(try_strptime(basedt, '%Y%m%d') AS DATE) AS week
    FROM e WHERE music_rank = 1 AND regexp_full_match(basedt, '[0-9]{8}') AND try_strptime(basedt, '%Y%m%d') IS NOT NULL
), g AS (
    SELECT *, week - INTERVAL (7 * row_number() OVER (PARTITION BY source, country_code, music_name, artist_name ORDER BY week)) DAY AS grp
    FROM w
)
SELECT source, country_code, music_name, artist_name, strftime(min(week), '%Y%m%d') AS start_week,
       strftime(max(week), '%Y%m%d') AS end_week, CAST(count(*) AS BIGINT) AS weeks
FROM g GROUP BY source, country_code, music_name, artist_name, grp
