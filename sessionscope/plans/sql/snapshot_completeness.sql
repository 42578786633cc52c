-- Distinct rows per fact table for every listed snapshot.
SELECT m.instance_id, m.snapshot_ts,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions) x WHERE x.instance_id = m.instance_id AND x.snapshot_ts = m.snapshot_ts) AS sessions,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM requests) x WHERE x.instance_id = m.instance_id AND x.snapshot_ts = m.snapshot_ts) AS requests,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM connections) x WHERE x.instance_id = m.instance_id AND x.snapshot_ts = m.snapshot_ts) AS connections,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM session_space) x WHERE x.instance_id = m.instance_id AND x.snapshot_ts = m.snapshot_ts) AS session_space,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM task_space) x WHERE x.instance_id = m.instance_id AND x.snapshot_ts = m.snapshot_ts) AS task_space,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM session_transactions) x WHERE x.instance_id = m.instance_id AND x.snapshot_ts = m.snapshot_ts) AS session_transactions
FROM snapshots m
