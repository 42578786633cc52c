-- Instances per major version as of each instance's newest snapshot.
SELECT major_version, count(*) AS instances, major_version >= 15 AS page_type_supported FROM snapshots m
WHERE snapshot_ts = (SELECT max(n.snapshot_ts) FROM snapshots n WHERE n.instance_id = m.instance_id)
GROUP BY major_version
