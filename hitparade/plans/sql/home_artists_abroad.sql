-- Foreign-market rows crediting any artist of the KR top 200 within two years up to 2025-12-31.
WITH home_pieces AS (
    SELECT DISTINCT upper(trim(piece, ' ')) AS artist
    FROM spotify_chart, unnest(string_split(artist_name, ',')) AS t(piece)
    WHERE country_code = 'KR' AND music_rank <= 200
      AND regexp_full_match(basedt, '[0-9]{8}')
      AND CAST(try_strptime(basedt, '%Y%m%d') AS DATE) BETWEEN DATE '2023-12-31' AND DATE '2025-12-31'
      AND trim(piece, ' ') <> ''
), candidates AS (
    SELECT * FROM spotify_chart
    WHERE country_code <> 'KR' AND artist_name IS NOT NULL AND artist_name <> '' AND music_id IS NOT NULL
)
SELECT DISTINCT c.basedt, c.country_code, c.music_id, c.music_name, c.music_rank,
       c.artist_name AS original_artist_name
FROM candidates c
WHERE EXISTS (
    SELECT 1 FROM unnest(string_split(c.artist_name, ',')) AS t(piece), home_pieces h
    WHERE upper(trim(piece, ' ')) = h.artist
)
