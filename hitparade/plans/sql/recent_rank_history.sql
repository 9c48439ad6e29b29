-- Home-market top-100 rows on the Mondays of the six months up to 2025-12-31, labelled.
WITH RECURSIVE cal(monday) AS (
    SELECT CAST(date_trunc('week', DATE '2025-12-31' - INTERVAL 6 MONTH) AS DATE)
    UNION ALL
    SELECT CAST(monday + INTERVAL 7 DAY AS DATE) FROM cal
    WHERE monday < CAST(date_trunc('week', DATE '2025-12-31') AS DATE)
), labels AS (
    SELECT strftime(monday, '%Y%m%d') AS basedt,
           strftime(monday, '%Y') || '년 ' || strftime(monday, '%m') || '월 '
           || CAST(row_number() OVER (PARTITION BY date_trunc('month', monday) ORDER BY monday) AS VARCHAR) || '주차' AS base_dt_str
    FROM cal
), home_rows AS (
    SELECT 'GENIE' AS data_source, basedt, music_name, artist_name, music_rank FROM genie_chart WHERE music_rank <= 100
    UNION ALL SELECT 'BUGS', basedt, music_name, artist_name, music_rank FROM bugs_chart WHERE music_rank <= 100
    UNION ALL SELECT 'BILLBOARD', basedt, music_name, artist_name, music_rank FROM billboard_chart WHERE music_rank <= 100
    UNION ALL SELECT 'SPOTIFY', basedt, music_name, artist_name, music_rank FROM spotify_chart
    WHERE music_rank <= 100 AND country_code = 'KR'
)
SELECT h.data_source, h.basedt, l.base_dt_str, h.music_name, h.artist_name, h.music_rank,
       CAST(101 - h.music_rank AS INTEGER) AS music_rank_point,
       CAST(h.music_rank AS VARCHAR) || '등' AS music_rank_str
FROM home_rows h JOIN labels l ON h.basedt = l.basedt
