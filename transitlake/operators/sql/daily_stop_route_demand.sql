-- Daily departures per stop and route by time period, with intensity score.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY consumed_at DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, departure_time DESC NULLS LAST,
             -- ties on the version columns: the greatest remaining values, column by column
             global_stop_id DESC NULLS LAST, stop_name DESC NULLS LAST, global_route_id DESC NULLS LAST, route_short_name DESC NULLS LAST,
             route_long_name DESC NULLS LAST, agency DESC NULLS LAST, city DESC NULLS LAST, scheduled_departure_time DESC NULLS LAST,
             is_real_time DESC NULLS LAST, trip_search_key DESC NULLS LAST, delay_seconds DESC NULLS LAST) AS rn
    FROM live_departures) WHERE rn = 1
), hourly AS (
  SELECT global_stop_id AS stop_id, global_route_id AS route_id,
         CAST(make_timestamp(scheduled_departure_time * 1000000) AS DATE) AS date,
         CAST(hour(make_timestamp(scheduled_departure_time * 1000000)) AS INTEGER) AS hour,
         count(*) AS n
  FROM staged WHERE global_stop_id IS NOT NULL AND global_route_id IS NOT NULL
  GROUP BY ALL
), daily AS (
  SELECT stop_id, route_id, date, sum(n) AS total,
         sum(CASE WHEN hour BETWEEN 7 AND 9 THEN n ELSE 0 END) AS am,
         sum(CASE WHEN hour BETWEEN 10 AND 15 THEN n ELSE 0 END) AS midday,
         sum(CASE WHEN hour BETWEEN 16 AND 19 THEN n ELSE 0 END) AS pm,
         sum(CASE WHEN hour BETWEEN 20 AND 23 THEN n ELSE 0 END) AS evening,
         sum(CASE WHEN hour BETWEEN 7 AND 23 THEN 0 ELSE n END) AS overnight,
         avg(n) AS avg_n, max(n) AS max_n
  FROM hourly GROUP BY ALL
)
SELECT stop_id, route_id, date, CAST(total AS BIGINT) AS total_departures,
       CAST(am AS BIGINT) AS am_peak_departures, CAST(midday AS BIGINT) AS midday_departures,
       CAST(pm AS BIGINT) AS pm_peak_departures, CAST(evening AS BIGINT) AS evening_departures,
       CAST(overnight AS BIGINT) AS overnight_departures,
       round(avg_n, 2) AS avg_hourly_departures, CAST(max_n AS BIGINT) AS max_hourly_departures,
       round(100.0 * (am + pm) / total, 2) AS peak_pct,
       CAST(CASE WHEN total >= 100 THEN 100 WHEN total >= 50 THEN 80 WHEN total >= 20 THEN 60
                 WHEN total >= 10 THEN 40 WHEN total >= 5 THEN 20 ELSE 10 END AS INTEGER)
         AS demand_intensity_score
FROM daily
