-- Sessions of listed snapshots with the snapshot's collector session and server version.
SELECT DISTINCT s.instance_id, s.snapshot_ts, s.session_id, s.login_name, m.collector_session_id, m.major_version
FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts
