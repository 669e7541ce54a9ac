-- Hourly crowding per route from the occupancy proxy (in hundredths).
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY consumed_at DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, departure_time DESC NULLS LAST,
             -- ties on the version columns: the greatest remaining values, column by column
             global_stop_id DESC NULLS LAST, stop_name DESC NULLS LAST, global_route_id DESC NULLS LAST, route_short_name DESC NULLS LAST,
             route_long_name DESC NULLS LAST, agency DESC NULLS LAST, city DESC NULLS LAST, scheduled_departure_time DESC NULLS LAST,
             is_real_time DESC NULLS LAST, trip_search_key DESC NULLS LAST, delay_seconds DESC NULLS LAST) AS rn
    FROM live_departures) WHERE rn = 1
), rows AS (
  SELECT global_route_id AS route_id, agency,
         CAST(make_timestamp(scheduled_departure_time * 1000000) AS DATE) AS date,
         CAST(hour(make_timestamp(scheduled_departure_time * 1000000)) AS INTEGER) AS hour,
         delay_seconds, is_real_time
  FROM staged WHERE scheduled_departure_time IS NOT NULL
), occ AS (
  SELECT *, CASE WHEN hour BETWEEN 7 AND 9 THEN 75 WHEN hour BETWEEN 17 AND 19 THEN 80
                 WHEN delay_seconds > 300 THEN 85 ELSE 50 END AS o
  FROM rows
), g AS (
  SELECT route_id, agency, date, hour, count(*) AS total, avg(o) AS a, median(o) AS med,
         max(o) AS mx,
         count(*) FILTER (WHERE o >= 90) AS crowded,
         count(*) FILTER (WHERE o >= 75) AS near,
         count(*) FILTER (WHERE o <= 25) AS low,
         count(*) FILTER (WHERE is_real_time) AS rt
  FROM occ GROUP BY ALL
)
SELECT route_id, agency, date, hour, CAST(total AS BIGINT) AS total_departures,
       round(a / 100.0, 4) AS avg_occupancy_ratio,
       round(CAST(med AS DOUBLE) / 100.0, 4) AS median_occupancy_ratio,
       round(mx / 100.0, 4) AS max_occupancy_ratio,
       CAST(crowded AS BIGINT) AS crowded_departures, round(100.0 * crowded / total, 2) AS crowded_pct,
       CAST(near AS BIGINT) AS near_capacity_departures,
       round(100.0 * near / total, 2) AS near_capacity_pct,
       CAST(low AS BIGINT) AS low_occupancy_departures, round(100.0 * low / total, 2) AS low_occupancy_pct,
       CAST(rt AS BIGINT) AS realtime_departures, round(100.0 * rt / total, 2) AS realtime_pct,
       round(a, 2) AS capacity_utilization_score
FROM g
