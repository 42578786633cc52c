-- First and last sighting and snapshot count of every user session identity.
SELECT instance_id, session_id, login_time, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT snapshot_ts) AS snapshots, lower(rtrim(arg_max(login_name, snapshot_ts))) AS login_name
FROM (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s WHERE s.is_user_process GROUP BY instance_id, session_id, login_time
