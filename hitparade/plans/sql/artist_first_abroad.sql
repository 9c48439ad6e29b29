-- For each artist on the KR chart (top 200): first KR week, first week abroad, and markets abroad that week.
WITH p AS (
    SELECT basedt, country_code, music_rank,
           upper(unnest(list_filter(list_transform(string_split(artist_name, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))) AS artist
    FROM spotify_chart WHERE artist_name IS NOT NULL AND regexp_full_match(basedt, '[0-9]{8}')
      AND try_strptime(basedt, '%Y%m%d') IS NOT NULL
), home AS (
    SELECT artist, min(basedt) AS first_home_week FROM p WHERE country_code = 'KR' AND music_rank <= 200 GROUP BY 1
), abroad AS (
    SELECT artist, min(basedt) AS first_abroad_week FROM p WHERE country_code <> 'KR' GROUP BY 1
)
SELECT h.artist, h.first_home_week, a.first_abroad_week,
       CAST(coalesce((SELECT count(DISTINCT country_code) FROM p
                      WHERE p.artist = h.artist AND p.country_code <> 'KR' AND p.basedt = a.first_abroad_week), 0) AS BIGINT)
           AS markets_first_week
FROM home h LEFT JOIN abroad a ON a.artist = h.artist
