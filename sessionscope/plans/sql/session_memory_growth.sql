-- User session identities whose memory grew from their first to their last sighting, in gigabytes.
WITH s AS (
  SELECT DISTINCT s.instance_id, s.snapshot_ts, s.session_id, s.login_time, s.login_name, s.memory_usage
  FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts
  WHERE s.is_user_process),
span AS (
  SELECT instance_id, session_id, login_time, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
         count(DISTINCT snapshot_ts) AS snapshots, max(memory_usage) AS peak
  FROM s GROUP BY instance_id, session_id, login_time),
ends AS (
  SELECT p.*,
    (SELECT min(memory_usage) FROM s WHERE s.instance_id = p.instance_id AND s.session_id = p.session_id
        AND s.login_time = p.login_time AND s.snapshot_ts = p.first_seen) AS first_mem,
    (SELECT max(memory_usage) FROM s WHERE s.instance_id = p.instance_id AND s.session_id = p.session_id
        AND s.login_time = p.login_time AND s.snapshot_ts = p.last_seen) AS last_mem,
    (SELECT lower(rtrim(max(login_name))) FROM s WHERE s.instance_id = p.instance_id AND s.session_id = p.session_id
        AND s.login_time = p.login_time AND s.snapshot_ts = p.last_seen) AS login_name
  FROM span p)
SELECT instance_id, session_id, login_time, login_name, first_seen, last_seen, snapshots,
       CAST(first_mem AS DOUBLE) / 131072 AS first_memory_gb,
       CAST(last_mem AS DOUBLE) / 131072 AS last_memory_gb,
       CAST(peak AS DOUBLE) / 131072 AS peak_memory_gb,
       CAST(last_mem - first_mem AS DOUBLE) / 131072 AS growth_gb
FROM ends
WHERE snapshots >= 2 AND last_mem > first_mem
