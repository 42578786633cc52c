-- Active requests with their running-time rank inside each snapshot.
SELECT *, ROW_NUMBER() OVER (PARTITION BY instance_id, snapshot_ts ORDER BY running_seconds DESC, session_id, request_id) AS duration_rank
FROM ({active_requests}) AS report
