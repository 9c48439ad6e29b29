-- Per month and market, the ten markets with the highest Jaccard overlap of distinct charted track ids.
WITH s AS (
    SELECT DISTINCT strftime(CAST(try_strptime(basedt, '%Y%m%d') AS DATE), '%Y-%m') AS month, country_code, music_id
    FROM spotify_chart
    WHERE music_id IS NOT NULL AND music_id <> '' AND regexp_full_match(basedt, '[0-9]{8}')
      AND try_strptime(basedt, '%Y%m%d') IS NOT NULL
), sizes AS (SELECT month, country_code, count(*) AS n FROM s GROUP BY 1, 2),
shared AS (
    SELECT a.month, a.country_code AS market, b.country_code AS other_market, count(*) AS shared
    FROM s a JOIN s b ON a.month = b.month AND a.music_id = b.music_id AND a.country_code <> b.country_code
    GROUP BY 1, 2, 3
), scored AS (
    SELECT sh.*, sh.shared / (x.n + y.n - sh.shared) AS jaccard
    FROM shared sh JOIN sizes x ON x.month = sh.month AND x.country_code = sh.market
    JOIN sizes y ON y.month = sh.month AND y.country_code = sh.other_market
)
SELECT month, market, other_market, CAST(shared AS BIGINT) AS shared, jaccard, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY month, market ORDER BY jaccard DESC, other_market) AS rank FROM scored)
WHERE rank <= 10
