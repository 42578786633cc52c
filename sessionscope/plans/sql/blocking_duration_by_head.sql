-- How long the requests held up by each head blocker have been running: the blocked requests of every session whose chain ends at the head.
WITH RECURSIVE reqs AS (SELECT DISTINCT * FROM requests),
edges AS (
  SELECT instance_id, snapshot_ts, session_id, min(blocking_session_id) AS blocker
  FROM reqs
  WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0 AND blocking_session_id <> session_id
  GROUP BY instance_id, snapshot_ts, session_id),
walk(instance_id, snapshot_ts, session_id, cur, depth) AS (
  SELECT instance_id, snapshot_ts, session_id, blocker, 1 FROM edges
  UNION ALL
  SELECT w.instance_id, w.snapshot_ts, w.session_id, e.blocker, w.depth + 1
  FROM walk w JOIN edges e ON e.instance_id = w.instance_id AND e.snapshot_ts = w.snapshot_ts AND e.session_id = w.cur
  WHERE w.depth <= (SELECT count(*) FROM edges e2 WHERE e2.instance_id = w.instance_id AND e2.snapshot_ts = w.snapshot_ts)),
heads AS (
  SELECT instance_id, snapshot_ts, session_id, cur AS head_session_id
  FROM walk w
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.instance_id = w.instance_id AND e.snapshot_ts = w.snapshot_ts AND e.session_id = w.cur)),
waits AS (
  SELECT h.instance_id, h.snapshot_ts, h.head_session_id, r.session_id,
         greatest(date_diff('second', r.start_time, r.snapshot_ts), 0) AS running
  FROM reqs r JOIN heads h
    ON h.instance_id = r.instance_id AND h.snapshot_ts = r.snapshot_ts AND h.session_id = r.session_id
  WHERE r.blocking_session_id IS NOT NULL AND r.blocking_session_id <> 0 AND r.blocking_session_id <> r.session_id)
SELECT w.instance_id, w.snapshot_ts, w.head_session_id,
       (SELECT min(s.login_name) FROM sessions s
         WHERE s.instance_id = w.instance_id AND s.snapshot_ts = w.snapshot_ts AND s.session_id = w.head_session_id) AS head_login_name,
       count(DISTINCT w.session_id) AS blocked_sessions,
       count(*) AS blocked_requests,
       CAST(sum(w.running) AS BIGINT) AS total_running_seconds,
       CAST(max(w.running) AS BIGINT) AS max_running_seconds
FROM waits w
GROUP BY w.instance_id, w.snapshot_ts, w.head_session_id
