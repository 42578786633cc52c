-- Sets of sessions that all wait for each other, directly or through others.
WITH RECURSIVE waits AS (
  SELECT DISTINCT r.instance_id, r.snapshot_ts, r.session_id AS a, r.blocking_session_id AS b
  FROM requests r JOIN snapshots m ON m.instance_id = r.instance_id AND m.snapshot_ts = r.snapshot_ts
  WHERE r.blocking_session_id IS NOT NULL AND r.blocking_session_id <> 0 AND r.blocking_session_id <> r.session_id),
paths AS (
  SELECT * FROM waits
  UNION
  SELECT p.instance_id, p.snapshot_ts, p.a, w.b
  FROM paths p JOIN waits w ON w.instance_id = p.instance_id AND w.snapshot_ts = p.snapshot_ts AND w.a = p.b),
members AS (
  SELECT p.instance_id, p.snapshot_ts, p.a AS session_id, min(q.a) AS first_session_id
  FROM paths p JOIN paths q ON q.instance_id = p.instance_id AND q.snapshot_ts = p.snapshot_ts AND q.a = p.b AND q.b = p.a
  GROUP BY ALL),
cycles AS (
  SELECT instance_id, snapshot_ts, first_session_id, array_agg(session_id ORDER BY session_id) AS session_ids FROM members GROUP BY ALL)
SELECT c.instance_id, c.snapshot_ts, c.first_session_id, c.session_ids,
       coalesce((SELECT array_agg(DISTINCT lower(rtrim(s.login_name)) ORDER BY lower(rtrim(s.login_name)))
                 FROM sessions s WHERE s.instance_id = c.instance_id AND s.snapshot_ts = c.snapshot_ts AND list_contains(c.session_ids, s.session_id)), []) AS login_names,
       (SELECT count(DISTINCT p.a) FROM paths p
        WHERE p.instance_id = c.instance_id AND p.snapshot_ts = c.snapshot_ts AND p.b = c.first_session_id AND NOT list_contains(c.session_ids, p.a)) AS held_up_sessions
FROM cycles c
