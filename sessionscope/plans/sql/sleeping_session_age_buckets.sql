-- Histogram of connected time of sleeping user connections per instance.
WITH s AS (
  SELECT c.instance_id, date_diff('second', c.connect_time, c.snapshot_ts) AS n
  FROM (SELECT DISTINCT * FROM connections) c
  JOIN (SELECT DISTINCT * FROM sessions) s
    ON s.instance_id = c.instance_id AND s.snapshot_ts = c.snapshot_ts AND s.session_id = c.session_id
  JOIN snapshots m ON m.instance_id = c.instance_id AND m.snapshot_ts = c.snapshot_ts
  WHERE s.is_user_process AND lower(rtrim(s.status)) = 'sleeping' AND c.session_id IS DISTINCT FROM m.collector_session_id)
SELECT instance_id, CASE WHEN n < 60 THEN '<1m' WHEN n < 3600 THEN '1m-1h' WHEN n < 86400 THEN '1h-1d' ELSE '>=1d' END AS bucket,
       count(*) AS connections
FROM s GROUP BY ALL
