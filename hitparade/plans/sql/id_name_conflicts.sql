-- Service ids stored with more than one distinct (title, credit) pair.
WITH e AS (
    SELECT 'bugs' AS source, music_id, music_name, artist_name FROM bugs_chart
    UNION ALL SELECT 'genie', music_id, music_name, artist_name FROM genie_chart
    UNION ALL SELECT 'spotify', music_id, music_name, artist_name FROM spotify_chart
), p AS (
    SELECT source, music_id, music_name, artist_name, count(*) AS n FROM e
    WHERE music_id IS NOT NULL AND music_id NOT IN ('', 'None') GROUP BY ALL
)
SELECT source, music_id, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM p GROUP BY 1, 2 HAVING count(*) > 1
