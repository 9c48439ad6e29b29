-- Composite weekly chart over canonical names (unified chart rules), home-market top 100.
WITH home_rows AS (
    SELECT * FROM @unified_chart@ AS unified WHERE music_rank <= 100
), means AS (
    SELECT basedt, music_name, artist_name,
           CAST(floor((200 * sum(score) + count(*)) / (2 * count(*))) AS BIGINT) AS h
    FROM home_rows
    GROUP BY 1, 2, 3
)
SELECT basedt, music_name, artist_name, h / 100.0 AS avg_score,
       CAST(rank() OVER (PARTITION BY basedt ORDER BY h DESC) AS INTEGER) AS integrated_rank
FROM means
