-- Market-table keys held by two or more rows, with the number of distinct rows among them.
WITH d AS (
    SELECT basedt, country_code, music_id, music_name, music_rank, artist_name, count(*) AS n
    FROM spotify_chart GROUP BY ALL
)
SELECT basedt, country_code, music_rank, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM d GROUP BY basedt, country_code, music_rank HAVING sum(n) > 1
