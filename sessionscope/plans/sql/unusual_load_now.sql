-- Requests by six of their properties in the newest snapshot, and on average in all earlier ones.
WITH active AS ({active_requests}),
taken AS (SELECT DISTINCT instance_id, snapshot_ts FROM snapshots),
servers AS (SELECT instance_id, max(snapshot_ts) AS newest, count(*) - 1 AS earlier FROM taken GROUP BY instance_id),
named AS (
  SELECT instance_id, snapshot_ts, 'login_name' AS dimension, lower(rtrim(login_name, ' ')) AS value FROM active
  UNION ALL SELECT instance_id, snapshot_ts, 'program_name', lower(rtrim(program_name, ' ')) FROM active
  UNION ALL SELECT instance_id, snapshot_ts, 'db_name', db_name FROM active
  UNION ALL SELECT instance_id, snapshot_ts, 'command', command FROM active
  UNION ALL SELECT instance_id, snapshot_ts, 'wait_type', wait_type FROM active
  UNION ALL SELECT instance_id, snapshot_ts, 'object_name', object_name FROM active)
SELECT n.instance_id, dimension, value, count(*) FILTER (snapshot_ts = newest) AS requests_now,
       count(*) FILTER (snapshot_ts < newest)::DOUBLE / nullif(any_value(earlier), 0) AS usual_requests,
       count(*) FILTER (snapshot_ts = newest) - count(*) FILTER (snapshot_ts < newest)::DOUBLE / nullif(any_value(earlier), 0) AS excess
FROM named n JOIN servers s ON s.instance_id = n.instance_id GROUP BY n.instance_id, dimension, value
