-- Each reading with the newest snapshot at or before it and the number of report rows in that snapshot.
WITH active AS (
  SELECT instance_id, snapshot_ts, count(*) AS n FROM (
{active_requests}
) q GROUP BY ALL),
idle AS (
  SELECT instance_id, snapshot_ts, count(*) AS n FROM (
{idle_transactions}
) q GROUP BY ALL),
blocked AS (
  SELECT instance_id, snapshot_ts, count(*) AS n FROM (
{blocking_chains}
) q GROUP BY ALL),
connected AS (
  SELECT instance_id, snapshot_ts, sum(connections_count) AS n FROM (
{connection_counts}
) q GROUP BY ALL),
readings AS (
  SELECT r.*, (SELECT max(m.snapshot_ts) FROM snapshots m WHERE m.instance_id = r.instance_id AND m.snapshot_ts <= r.sample_ts) AS snapshot_ts
  FROM (SELECT DISTINCT * FROM request_samples) r)
SELECT r.instance_id, r.session_key, r.request_id, r.sample_ts, r.start_time, r.login_name, r.command, r.cpu_time, r.snapshot_ts,
       date_diff('second', r.snapshot_ts, r.sample_ts) AS age_seconds,
       CASE WHEN r.snapshot_ts IS NOT NULL THEN coalesce(a.n, 0) END AS active_requests,
       CASE WHEN r.snapshot_ts IS NOT NULL THEN coalesce(i.n, 0) END AS idle_transactions,
       CASE WHEN r.snapshot_ts IS NOT NULL THEN coalesce(b.n, 0) END AS blocked_sessions,
       CASE WHEN r.snapshot_ts IS NOT NULL THEN coalesce(c.n, 0)::BIGINT END AS connections
FROM readings r
LEFT JOIN active a ON a.instance_id = r.instance_id AND a.snapshot_ts = r.snapshot_ts
LEFT JOIN idle i ON i.instance_id = r.instance_id AND i.snapshot_ts = r.snapshot_ts
LEFT JOIN blocked b ON b.instance_id = r.instance_id AND b.snapshot_ts = r.snapshot_ts
LEFT JOIN connected c ON c.instance_id = r.instance_id AND c.snapshot_ts = r.snapshot_ts
