-- Per track and week: distinct markets, best rank anywhere, and the KR rank.
SELECT basedt, music_id, CAST(count(DISTINCT country_code) AS BIGINT) AS markets, min(music_rank) AS best_rank,
       min(music_rank) FILTER (WHERE country_code = 'KR') AS home_rank
FROM spotify_chart WHERE music_id IS NOT NULL AND music_id <> ''
GROUP BY 1, 2
