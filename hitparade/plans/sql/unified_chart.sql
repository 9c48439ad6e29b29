-- All sources in one table with canonical names (first matching alias rule by priority,
-- otherwise 'feat' -> 'Feat' for bugs and spotify titles), points and a site name.
WITH rules AS (
    SELECT DISTINCT ON (source, field, priority) * FROM alias_rules ORDER BY source, field, priority
), raw_rows AS (
    SELECT 'billboard' AS source, basedt, music_name, music_rank, artist_name FROM billboard_chart
    UNION ALL SELECT 'bugs', basedt, music_name, music_rank, artist_name FROM bugs_chart
    UNION ALL SELECT 'genie', basedt, music_name, music_rank, artist_name FROM genie_chart
    UNION ALL SELECT 'spotify', basedt, music_name, music_rank, artist_name FROM spotify_chart
    WHERE country_code = 'KR' AND music_rank <= 100
), numbered AS (
    SELECT row_number() OVER () AS rid, * FROM raw_rows
), title_hit AS (
    SELECT n.rid, arg_min(r.replacement, r.priority) AS repl
    FROM numbered n JOIN rules r
      ON r.source = n.source AND r.field = 'title' AND r.match_value = n.music_name
     AND (r.match_title IS NULL OR r.match_title = n.music_name)
    GROUP BY n.rid
), artist_hit AS (
    SELECT n.rid, arg_min(r.replacement, r.priority) AS repl
    FROM numbered n JOIN rules r
      ON r.source = n.source AND r.field = 'artist' AND r.match_value = n.artist_name
     AND (r.match_title IS NULL OR r.match_title = n.music_name)
    GROUP BY n.rid
)
SELECT CASE WHEN regexp_full_match(n.basedt, '[0-9]{8}') THEN CAST(try_strptime(n.basedt, '%Y%m%d') AS DATE) END AS basedt,
       COALESCE(t.repl, CASE WHEN n.source IN ('bugs', 'spotify') THEN replace(n.music_name, 'feat', 'Feat') ELSE n.music_name END) AS music_name,
       n.music_rank,
       COALESCE(a.repl, n.artist_name) AS artist_name,
       CAST(101 - n.music_rank AS INTEGER) AS score,
       lower(n.source) AS site_name
FROM numbered n
LEFT JOIN title_hit t ON t.rid = n.rid
LEFT JOIN artist_hit a ON a.rid = n.rid
