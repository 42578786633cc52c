-- CPU between readings, spread evenly over the hours between them.
WITH used AS ({request_cpu_deltas}),
spans AS (SELECT *, coalesce(previous_ts, least(start_time, sample_ts)) AS began FROM used),
parts AS (
  SELECT *, unnest(generate_series(date_trunc('hour', began), date_trunc('hour', sample_ts), INTERVAL 1 HOUR)) AS hour FROM spans)
SELECT instance_id, hour, lower(rtrim(login_name, ' ')) AS login_name,
       sum(CASE WHEN began = sample_ts THEN cpu_used_ms
                ELSE cpu_used_ms * (epoch_us(least(sample_ts, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(began, hour)))::DOUBLE
                     / (epoch_us(sample_ts) - epoch_us(began)) END) AS cpu_used_ms,
       count(DISTINCT (session_key, request_id, start_time)) AS requests
FROM parts WHERE began = sample_ts OR hour < sample_ts GROUP BY ALL
