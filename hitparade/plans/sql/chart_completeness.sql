-- Per stored chart week: rows, distinct rows, NULL ranks, distinct ranks, max rank and missing ranks.
WITH e AS (
    SELECT 'billboard' AS source, NULL::VARCHAR AS country_code, basedt, music_id, music_name, music_rank, artist_name FROM billboard_chart
    UNION ALL SELECT 'bugs', NULL, basedt, music_id, music_name, music_rank, artist_name FROM bugs_chart
    UNION ALL SELECT 'genie', NULL, basedt, music_id, music_name, music_rank, artist_name FROM genie_chart
    UNION ALL SELECT 'spotify', country_code, basedt, music_id, music_name, music_rank, artist_name FROM spotify_chart
), w AS (
    SELECT source, country_code, basedt, count(*) AS rows,
           count(*) FILTER (WHERE music_rank IS NULL) AS null_ranks,
           count(DISTINCT music_rank) AS distinct_ranks, max(music_rank) AS max_rank,
           count(DISTINCT music_rank) FILTER (WHERE music_rank >= 1) AS covered
    FROM e GROUP BY 1, 2, 3
), d AS (
    SELECT source, country_code, basedt, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM e) GROUP BY 1, 2, 3
)
SELECT w.source, w.country_code, w.basedt, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(null_ranks AS BIGINT) AS null_ranks, CAST(distinct_ranks AS BIGINT) AS distinct_ranks, max_rank,
       CAST(CASE WHEN max_rank IS NULL OR max_rank < 1 THEN 0 ELSE max_rank - covered END AS BIGINT) AS missing_ranks
FROM w JOIN d ON w.source = d.source AND w.country_code IS NOT DISTINCT FROM d.country_code
             AND w.basedt IS NOT DISTINCT FROM d.basedt
