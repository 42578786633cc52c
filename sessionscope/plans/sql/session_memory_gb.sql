-- Each distinct session's memory in gigabytes.
SELECT DISTINCT instance_id, snapshot_ts, session_id, CAST(memory_usage AS DOUBLE) / 131072 AS memory_usage_gb
FROM sessions
