-- Per week and pair of home charts present that week: shared canonical songs (top 100) and Jaccard index.
WITH u AS (
    SELECT DISTINCT basedt, site_name, music_name, artist_name FROM @unified_chart@ AS unified
    WHERE music_rank BETWEEN 1 AND 100
), sizes AS (SELECT basedt, site_name, count(*) AS n FROM u GROUP BY 1, 2),
pairs AS (
    SELECT a.basedt, a.site_name AS site_a, b.site_name AS site_b, a.n AS na, b.n AS nb
    FROM sizes a JOIN sizes b ON a.basedt IS NOT DISTINCT FROM b.basedt AND a.site_name < b.site_name
), shared AS (
    SELECT x.basedt, x.site_name AS site_a, y.site_name AS site_b, count(*) AS shared
    FROM u x JOIN u y ON x.basedt IS NOT DISTINCT FROM y.basedt AND x.site_name < y.site_name
      AND x.music_name IS NOT DISTINCT FROM y.music_name AND x.artist_name IS NOT DISTINCT FROM y.artist_name
    GROUP BY 1, 2, 3
)
SELECT p.basedt, p.site_a, p.site_b, CAST(coalesce(s.shared, 0) AS BIGINT) AS shared,
       coalesce(s.shared, 0) / (p.na + p.nb - coalesce(s.shared, 0)) AS jaccard
FROM pairs p LEFT JOIN shared s ON p.basedt IS NOT DISTINCT FROM s.basedt AND p.site_a = s.site_a AND p.site_b = s.site_b
