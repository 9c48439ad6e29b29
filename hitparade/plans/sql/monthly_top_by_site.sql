-- Per service and month, songs ranked within the top five by weeks at number one (ties kept).
WITH firsts AS (
    SELECT 'BILLBOARD' AS site, basedt, music_name, artist_name FROM billboard_chart WHERE music_rank = 1
    UNION ALL SELECT 'BUGS', basedt, music_name, artist_name FROM bugs_chart WHERE music_rank = 1
    UNION ALL SELECT 'GENIE', basedt, music_name, artist_name FROM genie_chart WHERE music_rank = 1
    UNION ALL SELECT 'SPOTIFY', basedt, music_name, artist_name FROM spotify_chart WHERE music_rank = 1 AND country_code = 'KR'
), counted AS (
    SELECT site,
           strftime(CASE WHEN regexp_full_match(basedt, '[0-9]{8}') THEN CAST(try_strptime(basedt, '%Y%m%d') AS DATE) END, '%Y-%m') AS month,
           music_name, artist_name, count(*) AS top1_count
    FROM firsts GROUP BY 1, 2, 3, 4
)
SELECT site, month, music_name, artist_name, CAST(top1_count AS BIGINT) AS top1_count
FROM (SELECT *, rank() OVER (PARTITION BY site, month ORDER BY top1_count DESC) AS r FROM counted)
WHERE r <= 5
