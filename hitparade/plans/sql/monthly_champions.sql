-- Songs with the most composite-week wins per month (all markets, top 100), with six-month
-- buckets anchored at the first month with a winner and the bucket nearest 2025-12-31.
WITH all_rows AS (
    SELECT basedt, music_name, artist_name, music_rank FROM billboard_chart WHERE music_rank <= 100
    UNION ALL SELECT basedt, music_name, artist_name, music_rank FROM bugs_chart WHERE music_rank <= 100
    UNION ALL SELECT basedt, music_name, artist_name, music_rank FROM genie_chart WHERE music_rank <= 100
    UNION ALL SELECT basedt, music_name, artist_name, music_rank FROM spotify_chart WHERE music_rank <= 100
), means AS (
    SELECT CASE WHEN regexp_full_match(basedt, '[0-9]{8}') THEN CAST(try_strptime(basedt, '%Y%m%d') AS DATE) END AS week,
           music_name, artist_name,
           CAST(floor((200 * sum(101 - music_rank) + count(*)) / (2 * count(*))) AS BIGINT) AS h
    FROM all_rows GROUP BY 1, 2, 3
), winners AS (
    SELECT * FROM (SELECT *, dense_rank() OVER (PARTITION BY week ORDER BY h DESC) AS r FROM means) WHERE r = 1
), wins AS (
    SELECT strftime(week, '%Y-%m') AS month, music_name, artist_name, count(*) AS top1_count,
           CAST(date_trunc('month', min(week)) AS DATE) AS month_date
    FROM winners GROUP BY 1, 2, 3
), anchor AS (
    SELECT CAST(date_trunc('month', min(week)) AS DATE) AS a FROM winners
), labeled AS (
    SELECT w.*, CAST(floor(((year(month_date) * 12 + month(month_date)) - (year(a) * 12 + month(a))) / 6) AS INTEGER) AS b, a
    FROM wins w, anchor
), labeled2 AS (
    SELECT *, CAST(a + to_months(b * 6) AS DATE) AS period_start,
           strftime(a + to_months(b * 6), '%Y-%m') || '~' || strftime(a + to_months(b * 6 + 5), '%Y-%m') AS month6
    FROM labeled
), recent AS (
    SELECT month6 AS recent_month6 FROM (SELECT DISTINCT period_start, month6 FROM labeled2)
    ORDER BY abs(datediff('day', DATE '2025-12-31', CAST(period_start + INTERVAL 3 MONTH AS DATE))), period_start
    LIMIT 1
)
SELECT month, music_name, artist_name, CAST(top1_count AS BIGINT) AS top1_count, month6, recent_month6
FROM (SELECT *, rank() OVER (PARTITION BY month ORDER BY top1_count DESC) AS r FROM labeled2), recent
WHERE r = 1
