-- Per non-KR market and month: distinct (week, rank) positions and those crediting a KR top-200 artist of
-- the two years up to 2025-12-31.
WITH home AS (
    SELECT DISTINCT upper(trim(piece, ' ')) AS artist
    FROM spotify_chart, unnest(string_split(artist_name, ',')) AS t(piece)
    WHERE country_code = 'KR' AND music_rank <= 200 AND regexp_full_match(basedt, '[0-9]{8}')
      AND CAST(try_strptime(basedt, '%Y%m%d') AS DATE) BETWEEN DATE '2023-12-31' AND DATE '2025-12-31'
      AND trim(piece, ' ') <> ''
), f AS (
    SELECT *, strftime(CAST(try_strptime(basedt, '%Y%m%d') AS DATE), '%Y-%m') AS month FROM spotify_chart
    WHERE country_code <> 'KR' AND regexp_full_match(basedt, '[0-9]{8}')
), flagged AS (
    SELECT country_code, month, basedt, music_rank,
           max(CASE WHEN EXISTS (SELECT 1 FROM unnest(string_split(f.artist_name, ',')) AS t(piece), home h
                                 WHERE upper(trim(piece, ' ')) = h.artist) THEN 1 ELSE 0 END) AS home
    FROM f WHERE month IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT country_code, month, CAST(count(*) AS BIGINT) AS positions, CAST(sum(home) AS BIGINT) AS home_positions,
       sum(home) / count(*) AS share
FROM flagged GROUP BY 1, 2
