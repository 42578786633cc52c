-- Histogram of time since login of idle-in-transaction user sessions per instance.
WITH idle AS (
SELECT s.instance_id, s.snapshot_ts, s.session_id, s.host_name, s.login_name,
       (SELECT d.db_name FROM db_catalog d WHERE d.instance_id = s.instance_id AND d.database_id = s.database_id) AS db_name,
       s.program_name, s.status,
       CAST(s.memory_usage AS DOUBLE) / 131072 AS memory_usage_gb,
       CAST(date_diff('second', s.login_time, s.snapshot_ts) // 3600 AS VARCHAR) || ' hour(s), '
         || CAST((date_diff('second', s.login_time, s.snapshot_ts) % 3600) // 60 AS VARCHAR) || 'min, '
         || CAST(date_diff('second', s.login_time, s.snapshot_ts) % 60 AS VARCHAR) || ' sec' AS running_time,
       s.open_transaction_count,
       date_diff('second', s.login_time, s.snapshot_ts) AS running_seconds
FROM (SELECT DISTINCT * FROM sessions) s
WHERE s.is_user_process
  AND EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts)
  AND EXISTS (SELECT 1 FROM session_transactions x
              WHERE x.instance_id = s.instance_id AND x.snapshot_ts = s.snapshot_ts AND x.session_id = s.session_id)
  AND NOT EXISTS (SELECT 1 FROM requests r
                  WHERE r.instance_id = s.instance_id AND r.snapshot_ts = s.snapshot_ts AND r.session_id = s.session_id)
)
SELECT instance_id,
       CASE WHEN running_seconds < 60 THEN '<1m' WHEN running_seconds < 3600 THEN '1m-1h'
            WHEN running_seconds < 86400 THEN '1h-1d' ELSE '>=1d' END AS bucket,
       count(*) AS sessions
FROM idle GROUP BY ALL
