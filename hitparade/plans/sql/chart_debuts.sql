-- Per chart and week with rows: distinct songs in their first week on the chart, and their best rank.
WITH songs AS (
    SELECT source, country_code, basedt, music_name, artist_name, bool_or(movement = 'new') AS is_new,
           min(music_rank) FILTER (WHERE movement = 'new') AS debut_rank
    FROM @weekly_rank_movement@ AS moved
    GROUP BY ALL
)
SELECT source, country_code, basedt, CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS debuts,
       min(debut_rank) AS best_debut_rank
FROM songs
GROUP BY 1, 2, 3
