-- Total points per canonical song over the unified chart; global rank with gaps, NULL totals first.
WITH totals AS (
    SELECT music_name, artist_name, CAST(sum(score) AS BIGINT) AS total_score
    FROM @unified_chart@ AS unified
    GROUP BY 1, 2
)
SELECT music_name, artist_name, total_score,
       CAST(rank() OVER (ORDER BY total_score DESC NULLS FIRST) AS INTEGER) AS total_rank
FROM totals
