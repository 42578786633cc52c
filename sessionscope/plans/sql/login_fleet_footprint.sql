-- Per folded login: instances it connects to, distinct connections and the peak in one snapshot.
WITH uc AS (
  SELECT c.instance_id, c.snapshot_ts, c.connection_id, s.login_name, lower(rtrim(s.login_name)) AS fl
  FROM (SELECT DISTINCT * FROM connections) c JOIN (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s
    ON s.instance_id = c.instance_id AND s.snapshot_ts = c.snapshot_ts AND s.session_id = c.session_id
  WHERE s.is_user_process)
SELECT min(login_name) AS login_name, count(DISTINCT instance_id) AS instances, count(*) AS total_connections,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM uc u2 WHERE u2.fl = uc.fl GROUP BY u2.instance_id, u2.snapshot_ts)) AS peak_connections
FROM uc GROUP BY fl
