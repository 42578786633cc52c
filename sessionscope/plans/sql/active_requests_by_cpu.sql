-- Active requests with their CPU rank inside each snapshot.
SELECT *, ROW_NUMBER() OVER (PARTITION BY instance_id, snapshot_ts ORDER BY cpu_time DESC, session_id, request_id) AS cpu_rank
FROM ({active_requests}) AS report
