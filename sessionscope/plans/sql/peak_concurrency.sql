-- Greatest number of requests that ran at one moment of each hour.
WITH runs AS (
  SELECT instance_id, least(start_time, min(sample_ts)) AS began, max(sample_ts) AS ended
  FROM request_samples GROUP BY instance_id, session_key, request_id, start_time),
hours AS (
  SELECT DISTINCT instance_id, unnest(generate_series(date_trunc('hour', began), date_trunc('hour', ended), INTERVAL 1 HOUR)) AS hour FROM runs),
moments AS (
  SELECT instance_id, hour, hour AS ts FROM hours
  UNION SELECT instance_id, date_trunc('hour', began), began FROM runs),
counted AS (
  SELECT m.instance_id, m.hour, m.ts, count(*) AS n
  FROM moments m JOIN runs r ON r.instance_id = m.instance_id AND r.began <= m.ts AND r.ended >= m.ts
  GROUP BY ALL)
SELECT h.instance_id, h.hour, c.n AS peak_requests, c.ts AS peak_ts,
       (SELECT count(*) FROM runs r WHERE r.instance_id = h.instance_id AND r.began < h.hour + INTERVAL 1 HOUR AND r.ended >= h.hour) AS requests
FROM hours h JOIN counted c ON c.instance_id = h.instance_id AND c.hour = h.hour
QUALIFY row_number() OVER (PARTITION BY h.instance_id, h.hour ORDER BY c.n DESC, c.ts) = 1
