-- Distinct staged rows with the first failing check as reason: missing_key, bad_rank, bad_date,
-- too_long, then duplicate_key among rows of the same batch that passed the earlier checks.
WITH d AS (SELECT DISTINCT * FROM staged_rows),
c AS (
    SELECT *,
           regexp_replace(music_rank, '^\s+|\s+$', '', 'g') AS rank_text,
           CASE WHEN regexp_full_match(basedt, '[0-9]{8}') THEN CAST(try_strptime(basedt, '%Y%m%d') AS DATE)
                WHEN regexp_full_match(basedt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(basedt, '%Y-%m-%d') AS DATE)
           END AS day
    FROM d
), r AS (
    SELECT *,
           CASE WHEN regexp_full_match(rank_text, '[0-9]+') THEN TRY_CAST(rank_text AS INTEGER) END AS rank_value,
           CASE source WHEN 'billboard' THEN 200 ELSE 100 END AS name_width,
           CASE WHEN source IN ('billboard', 'genie') THEN 200 ELSE 100 END AS artist_width
    FROM c
), reasons AS (
    SELECT *,
           CASE WHEN basedt IS NULL OR music_rank IS NULL OR (source = 'spotify' AND country_code IS NULL) THEN 'missing_key'
                WHEN rank_value IS NULL THEN 'bad_rank'
                WHEN day IS NULL THEN 'bad_date'
                WHEN length(music_id) > 50 OR length(country_code) > 10 OR length(music_name) > name_width
                     OR length(artist_name) > artist_width THEN 'too_long'
           END AS first_reason,
           CASE WHEN day IS NOT NULL THEN strftime(day, '%Y%m%d') ELSE basedt END AS key_day
    FROM r
), dup AS (
    SELECT *, count(*) FILTER (WHERE first_reason IS NULL)
               OVER (PARTITION BY batch_id, key_day, country_code, rank_value) AS passing
    FROM reasons
)
SELECT batch_id, source, country_code, key_day AS basedt, music_id, music_name, rank_value AS music_rank,
       artist_name, staged_at,
       coalesce(first_reason, CASE WHEN passing > 1 THEN 'duplicate_key' END) IS NULL AS valid,
       coalesce(first_reason, CASE WHEN passing > 1 THEN 'duplicate_key' END) AS reason
FROM dup
