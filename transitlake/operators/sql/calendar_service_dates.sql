-- Dates each (agency, service) runs: weekday-flagged ranges plus and minus exceptions.
WITH cal AS (
  SELECT coalesce(nullif(regexp_extract(source_file, 'gtfs/([^/]+)', 1), ''), 'UNKNOWN') AS agency,
         service_id,
         try_strptime(trim(start_date), '%Y%m%d')::DATE AS s,
         try_strptime(trim(end_date), '%Y%m%d')::DATE AS e,
         [trim(sunday), trim(monday), trim(tuesday), trim(wednesday), trim(thursday),
          trim(friday), trim(saturday)] AS flags
  FROM gtfs_calendar
), base AS (
  SELECT agency, service_id, CAST(d AS DATE) AS service_date
  FROM cal, generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY) t(d)
  WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
    AND flags[dayofweek(CAST(d AS DATE)) + 1] = '1'
), exc AS (
  SELECT coalesce(nullif(regexp_extract(source_file, 'gtfs/([^/]+)', 1), ''), 'UNKNOWN') AS agency,
         service_id, try_strptime(trim(date), '%Y%m%d')::DATE AS service_date,
         trim(exception_type) AS t
  FROM gtfs_calendar_dates
)
SELECT DISTINCT agency, service_id, service_date FROM (
  SELECT * FROM base
  UNION
  SELECT agency, service_id, service_date FROM exc WHERE t = '1' AND service_date IS NOT NULL
) x
WHERE NOT EXISTS (
  SELECT 1 FROM exc r WHERE r.t = '2' AND r.agency = x.agency AND r.service_id = x.service_id
    AND r.service_date = x.service_date)
