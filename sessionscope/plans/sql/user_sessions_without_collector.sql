-- User sessions of listed snapshots except each snapshot's collector session.
SELECT DISTINCT s.instance_id, s.snapshot_ts, s.session_id, s.login_name, s.status
FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts
WHERE s.is_user_process AND s.session_id IS DISTINCT FROM m.collector_session_id
