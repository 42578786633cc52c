-- SQL batches with a higher mean CPU in an instance's newest week than in the week before.
WITH dated AS (
  SELECT r.*, (SELECT max(m.snapshot_ts) FROM snapshots m WHERE m.instance_id = r.instance_id) AS newest
  FROM (SELECT DISTINCT * FROM requests) r
  WHERE r.sql_handle IS NOT NULL
    AND EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = r.instance_id AND m.snapshot_ts = r.snapshot_ts)),
recent AS (
  SELECT instance_id, sql_handle, count(*) AS n, avg(cpu_time) AS cpu FROM dated
  WHERE snapshot_ts > newest - INTERVAL 7 DAY GROUP BY ALL),
earlier AS (
  SELECT instance_id, sql_handle, count(*) AS n, avg(cpu_time) AS cpu FROM dated
  WHERE snapshot_ts > newest - INTERVAL 14 DAY AND snapshot_ts <= newest - INTERVAL 7 DAY GROUP BY ALL)
SELECT a.instance_id, a.sql_handle, a.n AS recent_requests, b.n AS earlier_requests, a.cpu AS recent_cpu_ms, b.cpu AS earlier_cpu_ms,
       (SELECT max(t.text) FROM sql_texts t WHERE t.instance_id = a.instance_id AND t.sql_handle = a.sql_handle) AS text
FROM recent a JOIN earlier b USING (instance_id, sql_handle)
WHERE a.cpu > b.cpu
