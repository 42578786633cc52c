-- Requests per status and command for each instance and day.
SELECT instance_id, CAST(snapshot_ts AS DATE) AS snapshot_date, status, command, count(*) AS requests,
       count(*) FILTER (WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0) AS blocked
FROM (SELECT DISTINCT * FROM requests) GROUP BY ALL
