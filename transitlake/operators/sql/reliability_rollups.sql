-- Four roll-ups of the hourly route reliability mart in one long table.
SELECT 'on_time_by_route' AS profile, route_id AS group_value, avg(on_time_pct) AS value
FROM reliability_mart GROUP BY route_id
UNION ALL
SELECT 'score_by_hour', CAST(hour AS VARCHAR), avg(reliability_score)
FROM reliability_mart GROUP BY hour
UNION ALL
SELECT 'departures_by_weekday', dayname(date), CAST(sum(total_departures) AS DOUBLE)
FROM reliability_mart GROUP BY dayname(date)
UNION ALL
SELECT 'delay_by_route', route_id, avg(avg_delay_seconds)
FROM reliability_mart GROUP BY route_id
