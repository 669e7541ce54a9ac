-- Date by hour grid of the hourly route reliability mart for the seven days up to 2026-03-30.
SELECT date, hour, CAST(count(*) AS BIGINT) AS route_rows,
       round(avg(on_time_pct), 1) AS avg_on_time_pct,
       round(avg(avg_delay_seconds), 1) AS avg_delay_seconds
FROM reliability_mart
WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-30'
GROUP BY date, hour
