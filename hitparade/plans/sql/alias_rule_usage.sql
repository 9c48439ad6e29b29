WITH entries AS (
    SELECT 'billboard' AS source, basedt, music_name, artist_name FROM billboard_chart
    UNION ALL SELECT 'bugs', basedt, music_name, artist_name FROM bugs_chart
    UNION ALL SELECT 'genie', basedt, music_name, artist_name FROM genie_chart
    UNION ALL SELECT 'spotify', basedt, music_name, artist_name FROM spotify_chart
        WHERE country_code = 'KR' AND music_rank <= 100),
numbered AS (SELECT *, row_number() OVER () AS row_id FROM entries),
rules AS (SELECT DISTINCT * FROM alias_rules),
matched AS (
    SELECT r.source, r.field, r.priority, n.row_id, n.basedt,
           r.priority = min(r.priority) OVER (PARTITION BY n.row_id, r.field) AS decides
    FROM rules r JOIN numbered n
      ON n.source = r.source AND r.match_value = CASE r.field WHEN 'title' THEN n.music_name ELSE n.artist_name END
     AND (r.match_title IS NULL OR r.match_title = n.music_name))
SELECT r.source, r.field, r.priority, r.match_value, r.match_title, r.replacement,
       count(m.row_id) AS matched_rows, count(m.row_id) FILTER (m.decides) AS decided_rows,
       min(m.basedt) FILTER (m.decides) AS first_week, max(m.basedt) FILTER (m.decides) AS last_week
FROM rules r LEFT JOIN matched m USING (source, field, priority)
GROUP BY ALL
