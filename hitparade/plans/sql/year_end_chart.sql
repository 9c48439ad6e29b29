-- Per chart and year: songs by points (101 - rank over ranks 1..100), top 100 with ties.
WITH e AS (
    SELECT 'billboard' AS source, NULL::VARCHAR AS country_code, basedt, music_name, music_rank, artist_name FROM billboard_chart
    UNION ALL SELECT 'bugs', NULL, basedt, music_name, music_rank, artist_name FROM bugs_chart
    UNION ALL SELECT 'genie', NULL, basedt, music_name, music_rank, artist_name FROM genie_chart
    UNION ALL SELECT 'spotify', country_code, basedt, music_name, music_rank, artist_name FROM spotify_chart
), t AS (
    SELECT source, country_code, CAST(year(CAST(try_strptime(basedt, '%Y%m%d') AS DATE)) AS INTEGER) AS year,
           music_name, artist_name, CAST(sum(101 - music_rank) AS BIGINT) AS points
    FROM e WHERE music_rank BETWEEN 1 AND 100 AND regexp_full_match(basedt, '[0-9]{8}')
      AND try_strptime(basedt, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY source, country_code, year ORDER BY points DESC) AS INTEGER) AS year_rank
    FROM t
) WHERE year_rank <= 100
