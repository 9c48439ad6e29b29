-- Per market: rows with a credit, the most frequent credit (ties: smallest) and its share.
WITH c AS (
    SELECT country_code, artist_name, count(*) AS n FROM spotify_chart
    WHERE artist_name IS NOT NULL AND artist_name <> '' GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY n DESC, artist_name COLLATE "C") AS rn,
           sum(n) OVER (PARTITION BY country_code) AS total
    FROM c
)
SELECT country_code, CAST(total AS BIGINT) AS rows, artist_name AS top_credit, CAST(n AS BIGINT) AS top_rows,
       n / total AS top_share
FROM r WHERE rn = 1
