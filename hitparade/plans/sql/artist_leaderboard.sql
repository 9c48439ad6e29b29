-- Artists (credit pieces, upper-cased) ranked by distinct market chart positions they hold.
WITH p AS (
    SELECT basedt, country_code, music_rank, upper(unnest(
        list_filter(list_transform(string_split(artist_name, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))) AS artist
    FROM spotify_chart WHERE artist_name IS NOT NULL
), a AS (
    SELECT artist, CAST(count(DISTINCT (basedt, country_code, music_rank)) AS BIGINT) AS entries,
           CAST(count(DISTINCT country_code) FILTER (WHERE country_code <> 'GLOBAL') AS BIGINT) AS markets,
           min(music_rank) AS best_rank
    FROM p GROUP BY 1
)
SELECT artist, entries, markets, best_rank, CAST(rank() OVER (ORDER BY entries DESC) AS INTEGER) AS overall_rank
FROM a
