-- One row per non-empty, space-trimmed piece of each market row's comma-joined credit.
WITH pieces AS (
    SELECT basedt, country_code, music_rank, music_id,
           list_filter(list_transform(string_split(artist_name, ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS l
    FROM spotify_chart
    WHERE artist_name IS NOT NULL
)
SELECT basedt, country_code, music_rank, music_id,
       CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS piece_no, unnest(l) AS artist
FROM pieces
