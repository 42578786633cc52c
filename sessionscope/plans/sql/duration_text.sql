-- Running seconds (second boundaries crossed) and their text for each distinct request.
SELECT instance_id, snapshot_ts, session_id, request_id, date_diff('second', start_time, snapshot_ts) AS running_seconds,
       CAST(date_diff('second', start_time, snapshot_ts) // 3600 AS VARCHAR) || ' hour(s), ' || CAST((date_diff('second', start_time, snapshot_ts) % 3600) // 60 AS VARCHAR) || 'min, '
         || CAST(date_diff('second', start_time, snapshot_ts) % 60 AS VARCHAR) || ' sec' AS running_time
FROM (SELECT DISTINCT * FROM requests)
