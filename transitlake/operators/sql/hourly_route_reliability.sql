-- Hourly reliability per route: status counts, delay and headway statistics, score.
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
  SELECT global_route_id AS route_id, route_short_name, agency,
         CAST(make_timestamp(scheduled_departure_time * 1000000) AS DATE) AS date,
         CAST(hour(make_timestamp(scheduled_departure_time * 1000000)) AS INTEGER) AS hour,
         delay_seconds, consumed_at
  FROM staged
  WHERE scheduled_departure_time IS NOT NULL AND global_route_id IS NOT NULL
), gaps AS (
  SELECT global_route_id AS route_id, scheduled_departure_time,
         departure_time - lag(departure_time) OVER (
           PARTITION BY global_stop_id, global_route_id ORDER BY departure_time, id) AS h
  FROM staged
  WHERE global_route_id IS NOT NULL AND global_stop_id IS NOT NULL AND departure_time IS NOT NULL
), hw AS (
  SELECT route_id,
         CAST(make_timestamp(scheduled_departure_time * 1000000) AS DATE) AS date,
         CAST(hour(make_timestamp(scheduled_departure_time * 1000000)) AS INTEGER) AS hour,
         count(*) AS n, avg(h) AS m, median(h) AS med, stddev_samp(h) AS sd
  FROM gaps WHERE h BETWEEN 60 AND 7200 GROUP BY ALL
), g AS (
  SELECT route_id, route_short_name, agency, date, hour,
         count(*) AS total,
         count(*) FILTER (WHERE delay_seconds <= 0) AS on_time,
         count(*) FILTER (WHERE delay_seconds > 0 AND delay_seconds <= 300) AS late,
         count(*) FILTER (WHERE delay_seconds > 300) AS very_late,
         avg(delay_seconds) AS avg_d, median(delay_seconds) AS med_d,
         stddev_samp(delay_seconds) AS sd_d, max(consumed_at) AS last_update
  FROM rows GROUP BY ALL
), j AS (
  SELECT g.*, hw.n, hw.m, hw.med, hw.sd, hw.sd / hw.m AS cv
  FROM g LEFT JOIN hw ON g.route_id = hw.route_id AND g.date = hw.date AND g.hour = hw.hour
)
SELECT route_id, route_short_name, agency, date, hour,
       CAST(total AS BIGINT) AS total_departures, CAST(on_time AS BIGINT) AS on_time_departures,
       CAST(0 AS BIGINT) AS early_departures, CAST(late AS BIGINT) AS late_departures,
       CAST(very_late AS BIGINT) AS very_late_departures,
       round(100.0 * on_time / total, 2) AS on_time_pct,
       round(avg_d, 2) AS avg_delay_seconds,
       round(CAST(med_d AS DOUBLE), 2) AS median_delay_seconds,
       round(sd_d, 2) AS stddev_delay_seconds,
       CAST(coalesce(n, 0) AS BIGINT) AS headway_count,
       round(m / 60.0, 2) AS avg_headway_minutes,
       round(med / 60.0, 2) AS median_headway_minutes,
       round(cv, 4) AS headway_cv,
       round(CASE WHEN total < 3 THEN NULL ELSE
         50.0 * on_time / total
         + greatest(0.0, 30.0 - 3.0 * coalesce(avg_d, 0.0) / 60.0)
         + CASE WHEN cv IS NULL THEN 10 WHEN cv < 0.3 THEN 20 WHEN cv < 0.5 THEN 15
                WHEN cv < 0.7 THEN 10 ELSE 5 END END, 2) AS reliability_score,
       last_update
FROM j
