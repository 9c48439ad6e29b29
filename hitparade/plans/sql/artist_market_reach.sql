-- Per upper-cased credit piece and month: markets other than GLOBAL, and distinct (week, market, rank) keys.
WITH p AS (
    SELECT basedt, country_code, music_rank,
           strftime(CAST(try_strptime(basedt, '%Y%m%d') AS DATE), '%Y-%m') AS month,
           upper(unnest(list_filter(list_transform(string_split(artist_name, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))) AS artist
    FROM spotify_chart WHERE artist_name IS NOT NULL AND regexp_full_match(basedt, '[0-9]{8}')
)
SELECT artist, month,
       CAST(count(DISTINCT country_code) FILTER (WHERE country_code <> 'GLOBAL') AS BIGINT) AS markets,
       CAST(count(DISTINCT (basedt, country_code, music_rank)) AS BIGINT) AS entries
FROM p WHERE month IS NOT NULL GROUP BY 1, 2
