-- Connections of sleeping user sessions with their last batch text.
WITH texts AS (
  SELECT instance_id, sql_handle, text FROM sql_texts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY instance_id, sql_handle
                             ORDER BY text DESC NULLS LAST, dbid DESC NULLS LAST, objectid DESC NULLS LAST) = 1),
report AS (
  SELECT c.instance_id, c.snapshot_ts, c.session_id, c.connection_id, s.host_name, s.login_name, s.program_name,
         (SELECT d.db_name FROM db_catalog d WHERE d.instance_id = s.instance_id AND d.database_id = s.database_id) AS db_name,
         s.status, s.open_transaction_count,
         CAST(date_diff('second', c.connect_time, c.snapshot_ts) // 3600 AS VARCHAR) || ' hour(s), ' || CAST((date_diff('second', c.connect_time, c.snapshot_ts) % 3600) // 60 AS VARCHAR) || 'min, ' || CAST(date_diff('second', c.connect_time, c.snapshot_ts) % 60 AS VARCHAR) || ' sec' AS running_time,
         (SELECT t.text FROM texts t WHERE t.instance_id = c.instance_id AND t.sql_handle = c.most_recent_sql_handle)
           AS most_recent_sql_handle,
         date_diff('second', c.connect_time, c.snapshot_ts) AS running_seconds
  FROM (SELECT DISTINCT * FROM connections) c
  JOIN (SELECT DISTINCT * FROM sessions) s
    ON s.instance_id = c.instance_id AND s.snapshot_ts = c.snapshot_ts AND s.session_id = c.session_id
  JOIN snapshots m ON m.instance_id = c.instance_id AND m.snapshot_ts = c.snapshot_ts
  WHERE s.is_user_process AND lower(rtrim(s.status)) = 'sleeping'
    AND c.session_id IS DISTINCT FROM m.collector_session_id)
SELECT * FROM report
