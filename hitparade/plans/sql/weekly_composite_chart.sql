-- Composite weekly chart: mean points per week and song over the home-market charts,
-- rounded half up to hundredths, ranked with gaps within the week.
WITH home_rows AS (
    SELECT basedt, music_name, artist_name, music_rank FROM billboard_chart WHERE music_rank <= 100
    UNION ALL
    SELECT basedt, music_name, artist_name, music_rank FROM bugs_chart WHERE music_rank <= 100
    UNION ALL
    SELECT basedt, music_name, artist_name, music_rank FROM genie_chart WHERE music_rank <= 100
    UNION ALL
    SELECT basedt, music_name, artist_name, music_rank FROM spotify_chart
    WHERE country_code = 'KR' AND music_rank <= 100
), means AS (
    SELECT CASE WHEN regexp_full_match(basedt, '[0-9]{8}') THEN CAST(try_strptime(basedt, '%Y%m%d') AS DATE) END AS basedt,
           music_name, artist_name,
           CAST(floor((200 * sum(101 - music_rank) + count(*)) / (2 * count(*))) AS BIGINT) AS h
    FROM home_rows
    GROUP BY 1, 2, 3
)
SELECT basedt, music_name, artist_name, h / 100.0 AS avg_score,
       CAST(rank() OVER (PARTITION BY basedt ORDER BY h DESC) AS INTEGER) AS integrated_rank
FROM means
