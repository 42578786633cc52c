-- Commands reporting progress: first and last sighting, best percent and expected finish.
WITH r AS (SELECT DISTINCT * FROM requests WHERE percent_complete > 0)
SELECT instance_id, session_id, start_time, command, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       max(percent_complete) AS max_percent,
       arg_max(snapshot_ts + to_seconds(estimated_completion_time // 1000), (snapshot_ts, percent_complete)) AS est_finish
FROM r GROUP BY instance_id, session_id, start_time, command
