-- Per valid staged batch and already stored week it holds: each rank in the batch or the stored week,
-- labelled added, removed, same (the batch's song equals a stored song at that rank) or changed.
WITH b AS (
    SELECT batch_id, source, country_code, basedt, music_rank, music_name, artist_name
    FROM @conform_batch@ AS c WHERE valid
), s AS (
    SELECT DISTINCT * FROM (
        SELECT 'billboard' AS source, NULL::VARCHAR AS country_code, basedt, music_rank, music_name, artist_name FROM billboard_chart
        UNION ALL SELECT 'bugs', NULL, basedt, music_rank, music_name, artist_name FROM bugs_chart
        UNION ALL SELECT 'genie', NULL, basedt, music_rank, music_name, artist_name FROM genie_chart
        UNION ALL SELECT 'spotify', country_code, basedt, music_rank, music_name, artist_name FROM spotify_chart
    ) WHERE music_rank IS NOT NULL
), weeks AS (
    SELECT DISTINCT b.batch_id, b.source, b.country_code, b.basedt FROM b
    WHERE EXISTS (SELECT 1 FROM s WHERE s.source = b.source AND s.country_code IS NOT DISTINCT FROM b.country_code
                  AND s.basedt = b.basedt)
), ranks AS (
    SELECT w.batch_id, w.source, w.country_code, w.basedt, b.music_rank FROM weeks w JOIN b
      ON b.batch_id = w.batch_id AND b.source = w.source AND b.country_code IS NOT DISTINCT FROM w.country_code AND b.basedt = w.basedt
    UNION
    SELECT w.batch_id, w.source, w.country_code, w.basedt, s.music_rank FROM weeks w JOIN s
      ON s.source = w.source AND s.country_code IS NOT DISTINCT FROM w.country_code AND s.basedt = w.basedt
)
SELECT r.batch_id, r.source, r.country_code, r.basedt, r.music_rank,
       CASE WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.source = r.source AND s.country_code IS NOT DISTINCT FROM r.country_code
                             AND s.basedt = r.basedt AND s.music_rank = r.music_rank) THEN 'added'
            WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.batch_id = r.batch_id AND b.source = r.source
                             AND b.country_code IS NOT DISTINCT FROM r.country_code AND b.basedt = r.basedt
                             AND b.music_rank = r.music_rank) THEN 'removed'
            WHEN EXISTS (SELECT 1 FROM b JOIN s ON s.source = b.source AND s.country_code IS NOT DISTINCT FROM b.country_code
                           AND s.basedt = b.basedt AND s.music_rank = b.music_rank
                           AND s.music_name IS NOT DISTINCT FROM b.music_name AND s.artist_name IS NOT DISTINCT FROM b.artist_name
                         WHERE b.batch_id = r.batch_id AND b.source = r.source AND b.country_code IS NOT DISTINCT FROM r.country_code
                           AND b.basedt = r.basedt AND b.music_rank = r.music_rank) THEN 'same'
            ELSE 'changed' END AS change
FROM ranks r
