WITH arrivals AS (
    SELECT music_id, country_code, min(strptime(basedt, '%Y%m%d')::DATE) AS arrival
    FROM spotify_chart
    WHERE music_id <> '' AND country_code <> 'GLOBAL' AND regexp_full_match(basedt, '[0-9]{8}')
      AND try_strptime(basedt, '%Y%m%d') IS NOT NULL
    GROUP BY ALL),
debuts AS (SELECT music_id, min(arrival) AS debut FROM arrivals GROUP BY music_id HAVING count(*) > 1)
SELECT country_code, count(*) AS tracks, count(*) FILTER (arrival = debut) AS first_tracks,
       avg(arrival - debut) / 7 AS mean_lag_weeks
FROM arrivals JOIN debuts USING (music_id)
GROUP BY country_code
