-- Resources most contended by lock waits per instance.
SELECT instance_id, wait_resource, count(*) AS lock_waits, count(DISTINCT snapshot_ts) AS snapshots,
       count(DISTINCT (snapshot_ts, session_id)) AS blocked_sessions
FROM (SELECT DISTINCT * FROM requests) WHERE starts_with(wait_type, 'LCK_')
GROUP BY instance_id, wait_resource
