-- Distinct stored rows of the single-market tables with their number of copies.
WITH rows AS (
    SELECT 'billboard' AS source, * FROM billboard_chart
    UNION ALL SELECT 'bugs', * FROM bugs_chart
    UNION ALL SELECT 'genie', * FROM genie_chart
)
SELECT source, basedt, music_id, music_name, music_rank, artist_name, CAST(count(*) AS BIGINT) AS copies
FROM rows GROUP BY ALL
