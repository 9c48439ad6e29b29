-- The latest fetch per (source, market, week, page number): greatest fetched_at, then page_id.
SELECT page_id, source, country_code, basedt, page_no, url, fetched_at, html
FROM (
    SELECT *, row_number() OVER (PARTITION BY source, country_code, basedt, page_no
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM chart_pages
) WHERE rn = 1
