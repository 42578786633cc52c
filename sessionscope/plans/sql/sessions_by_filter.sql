-- Sessions chosen by filter '53' (a session id) and by filter 'Svc_Orders' (a login).
SELECT DISTINCT '53' AS filter, instance_id, snapshot_ts, session_id, login_name FROM sessions WHERE session_id = 53
UNION ALL
SELECT DISTINCT 'Svc_Orders' AS filter, instance_id, snapshot_ts, session_id, login_name FROM sessions
WHERE lower(rtrim(login_name)) = lower(rtrim('Svc_Orders'))
