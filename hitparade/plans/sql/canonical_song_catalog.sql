-- One entry per canonical song of the unified chart: sorted sites, first and last week, rows.
SELECT music_name, artist_name, list_sort(list_distinct(list(site_name))) AS sites, min(basedt) AS first_week,
       max(basedt) AS last_week, CAST(count(*) AS BIGINT) AS rows
FROM @unified_chart@ AS unified GROUP BY 1, 2
