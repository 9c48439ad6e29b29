-- Per market batch: keys new to the table (inserted) and stored rows matched (updated), each batch counted
-- against the table as left by the batches before it (order: earliest staged_at, then batch id).
WITH valid AS (
    SELECT batch_id, basedt, country_code, music_rank, staged_at
    FROM @conform_batch@ AS c WHERE valid AND source = 'spotify'
), batch_order AS (
    SELECT batch_id, min(staged_at) AS first_at FROM valid GROUP BY 1
), keys AS (
    SELECT DISTINCT v.batch_id, v.basedt, v.country_code, v.music_rank, o.first_at
    FROM valid v JOIN batch_order o USING (batch_id)
), stored AS (
    SELECT basedt, country_code, music_rank, count(*) AS n FROM spotify_chart GROUP BY 1, 2, 3
), marked AS (
    SELECT k.*, coalesce(s.n, 0) AS stored_rows,
           row_number() OVER (PARTITION BY k.basedt, k.country_code, k.music_rank ORDER BY k.first_at, k.batch_id) AS nth
    FROM keys k LEFT JOIN stored s
      ON s.basedt = k.basedt AND s.country_code = k.country_code AND s.music_rank = k.music_rank
), per_batch AS (
    SELECT batch_id,
           count(*) FILTER (WHERE stored_rows = 0 AND nth = 1) AS inserted,
           sum(CASE WHEN stored_rows > 0 THEN stored_rows WHEN nth = 1 THEN 0 ELSE 1 END) AS updated
    FROM marked GROUP BY 1
), all_batches AS (
    SELECT DISTINCT batch_id FROM staged_rows WHERE source = 'spotify'
)
SELECT a.batch_id, CAST(coalesce(p.inserted, 0) AS BIGINT) AS inserted, CAST(coalesce(p.updated, 0) AS BIGINT) AS updated,
       CAST(coalesce(p.inserted, 0) + coalesce(p.updated, 0) AS BIGINT) AS total
FROM all_batches a LEFT JOIN per_batch p USING (batch_id)
