-- Per market and month, artists ranked by distinct (week, rank) positions; top ten with ties.
WITH p AS (
    SELECT country_code, strftime(CAST(try_strptime(basedt, '%Y%m%d') AS DATE), '%Y-%m') AS month, basedt, music_rank,
           upper(unnest(list_filter(list_transform(string_split(artist_name, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))) AS artist
    FROM spotify_chart WHERE artist_name IS NOT NULL AND regexp_full_match(basedt, '[0-9]{8}')
), a AS (
    SELECT country_code, month, artist, CAST(count(DISTINCT (basedt, music_rank)) AS BIGINT) AS entries
    FROM p WHERE month IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM (
    SELECT country_code, month, artist, entries,
           CAST(rank() OVER (PARTITION BY country_code, month ORDER BY entries DESC) AS INTEGER) AS artist_rank
    FROM a
) WHERE artist_rank <= 10
