-- Client hosts per folded login with first and last sighting and instance count.
SELECT min(login_name) AS login_name, host_name, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT instance_id) AS instances
FROM (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s WHERE s.is_user_process AND s.host_name IS NOT NULL
GROUP BY lower(rtrim(login_name)), host_name
