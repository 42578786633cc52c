-- Net temp space in use per instance and snapshot; sessions without a figure are skipped.
WITH mb AS (
{session_temp_space_mb}
)
SELECT instance_id, snapshot_ts, CAST(sum(user_obj_in_tempdb_MB) AS BIGINT) AS user_mb,
       CAST(sum(internal_obj_in_tempdb_MB) AS BIGINT) AS internal_mb, count(user_obj_in_tempdb_MB) AS sessions_counted
FROM mb GROUP BY instance_id, snapshot_ts
