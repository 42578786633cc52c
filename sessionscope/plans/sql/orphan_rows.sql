-- Rows whose session is missing from their snapshot, per table and instance.
SELECT 'requests' AS table_name, instance_id, count(*) AS orphan_rows,
       count(DISTINCT (snapshot_ts, session_id)) AS orphan_sessions
FROM (SELECT DISTINCT * FROM requests) x
WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.instance_id = x.instance_id AND s.snapshot_ts = x.snapshot_ts AND s.session_id = x.session_id)
GROUP BY instance_id
UNION ALL
SELECT 'connections' AS table_name, instance_id, count(*) AS orphan_rows,
       count(DISTINCT (snapshot_ts, session_id)) AS orphan_sessions
FROM (SELECT DISTINCT * FROM connections) x
WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.instance_id = x.instance_id AND s.snapshot_ts = x.snapshot_ts AND s.session_id = x.session_id)
GROUP BY instance_id
UNION ALL
SELECT 'session_transactions' AS table_name, instance_id, count(*) AS orphan_rows,
       count(DISTINCT (snapshot_ts, session_id)) AS orphan_sessions
FROM (SELECT DISTINCT * FROM session_transactions) x
WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.instance_id = x.instance_id AND s.snapshot_ts = x.snapshot_ts AND s.session_id = x.session_id)
GROUP BY instance_id
