-- Sessions that are idle in a transaction in only one of two consecutive snapshots.
WITH idle AS (
  SELECT q.*, (SELECT min(s.login_time) FROM sessions s
               WHERE s.instance_id = q.instance_id AND s.snapshot_ts = q.snapshot_ts AND s.session_id = q.session_id) AS login_time
  FROM (
{idle_transactions}
) q),
steps AS (
  SELECT instance_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS previous_ts
  FROM (SELECT DISTINCT instance_id, snapshot_ts FROM snapshots)),
changes AS (
  SELECT i.instance_id, i.session_id, i.login_time, p.snapshot_ts, 'began' AS change, i.login_name
  FROM steps p JOIN idle i ON i.instance_id = p.instance_id AND i.snapshot_ts = p.snapshot_ts
  WHERE NOT EXISTS (SELECT 1 FROM idle e WHERE e.instance_id = i.instance_id AND e.snapshot_ts = p.previous_ts
                    AND e.session_id = i.session_id AND e.login_time = i.login_time)
  UNION ALL
  SELECT i.instance_id, i.session_id, i.login_time, p.snapshot_ts, 'ended', i.login_name
  FROM steps p JOIN idle i ON i.instance_id = p.instance_id AND i.snapshot_ts = p.previous_ts
  WHERE NOT EXISTS (SELECT 1 FROM idle l WHERE l.instance_id = i.instance_id AND l.snapshot_ts = p.snapshot_ts
                    AND l.session_id = i.session_id AND l.login_time = i.login_time))
SELECT c.*, CASE WHEN change = 'ended' THEN date_diff('second',
         (SELECT max(b.snapshot_ts) FROM changes b WHERE b.change = 'began' AND b.instance_id = c.instance_id
          AND b.session_id = c.session_id AND b.login_time = c.login_time AND b.snapshot_ts < c.snapshot_ts), c.snapshot_ts) END AS held_seconds
FROM changes c
