-- Total points per canonical song within each calendar year of the unified chart, ranked (NULL totals first).
WITH totals AS (
    SELECT CAST(year(basedt) AS INTEGER) AS year, music_name, artist_name, CAST(sum(score) AS BIGINT) AS total_score
    FROM @unified_chart@ AS unified
    GROUP BY 1, 2, 3
)
SELECT year, music_name, artist_name, total_score,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_score DESC NULLS FIRST) AS INTEGER) AS total_rank
FROM totals
