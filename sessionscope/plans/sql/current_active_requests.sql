-- Active requests of each instance's newest snapshot.
SELECT report.*
FROM ({active_requests}) AS report
WHERE report.snapshot_ts = (SELECT max(n.snapshot_ts) FROM snapshots n WHERE n.instance_id = report.instance_id)
