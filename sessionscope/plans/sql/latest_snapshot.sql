-- The newest snapshot of each instance.
SELECT instance_id, snapshot_ts, collector_session_id, major_version, landed_at FROM snapshots m
WHERE snapshot_ts = (SELECT max(n.snapshot_ts) FROM snapshots n WHERE n.instance_id = m.instance_id)
