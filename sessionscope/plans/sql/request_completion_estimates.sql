-- Remaining time text and expected completion time of each distinct request.
SELECT instance_id, snapshot_ts, session_id, request_id,
       CAST((estimated_completion_time // 1000) // 3600 AS VARCHAR) || ' hour(s), ' || CAST(((estimated_completion_time // 1000) % 3600) // 60 AS VARCHAR) || 'min, '
         || CAST((estimated_completion_time // 1000) % 60 AS VARCHAR) || ' sec' AS est_time_to_go,
       snapshot_ts + to_seconds((estimated_completion_time // 1000)) AS est_completion_time
FROM (SELECT DISTINCT * FROM requests)
