-- Per distinct chart row with a rank and a valid week: the song's smallest rank on the chart exactly 7 days
-- earlier, and new / re-entry / up / down / same.
WITH e AS (
    SELECT 'billboard' AS source, NULL::VARCHAR AS country_code, basedt, music_name, music_rank, artist_name FROM billboard_chart
    UNION ALL SELECT 'bugs', NULL, basedt, music_name, music_rank, artist_name FROM bugs_chart
    UNION ALL SELECT 'genie', NULL, basedt, music_name, music_rank, artist_name FROM genie_chart
    UNION ALL SELECT 'spotify', country_code, basedt, music_name, music_rank, artist_name FROM spotify_chart
), r AS (
    SELECT DISTINCT source, country_code, basedt, music_rank, music_name, artist_name,
           CAST(try_strptime(basedt, '%Y%m%d') AS DATE) AS week
    FROM e WHERE music_rank IS NOT NULL AND regexp_full_match(basedt, '[0-9]{8}')
      AND try_strptime(basedt, '%Y%m%d') IS NOT NULL
), w AS (
    SELECT source, country_code, music_name, artist_name, week, min(music_rank) AS best FROM r GROUP BY ALL
), f AS (
    SELECT source, country_code, music_name, artist_name, min(week) AS first_week FROM w GROUP BY ALL
)
SELECT r.source, r.country_code, r.basedt, r.music_rank, r.music_name, r.artist_name, p.best AS prev_rank,
       CASE WHEN r.week = f.first_week THEN 'new'
            WHEN p.best IS NULL THEN 're-entry'
            WHEN r.music_rank < p.best THEN 'up'
            WHEN r.music_rank > p.best THEN 'down'
            ELSE 'same' END AS movement
FROM r
JOIN f ON r.source = f.source AND r.country_code IS NOT DISTINCT FROM f.country_code
      AND r.music_name IS NOT DISTINCT FROM f.music_name AND r.artist_name IS NOT DISTINCT FROM f.artist_name
LEFT JOIN w AS p ON r.source = p.source AND r.country_code IS NOT DISTINCT FROM p.country_code
      AND r.music_name IS NOT DISTINCT FROM p.music_name AND r.artist_name IS NOT DISTINCT FROM p.artist_name
      AND p.week = r.week - INTERVAL 7 DAY
