-- Net temp space per folded login, server and day: peak and average of what a snapshot shows in use.
WITH listed AS (
  SELECT DISTINCT s.* FROM sessions s JOIN snapshots USING (instance_id, snapshot_ts) WHERE s.is_user_process),
held AS (
  SELECT lower(rtrim(login_name)) AS login, instance_id, snapshot_ts, min(login_name) AS login_name,
         sum(user_obj_in_tempdb_MB) AS user_mb, sum(internal_obj_in_tempdb_MB) AS internal_mb
  FROM ({session_temp_space_mb}) AS space JOIN listed USING (instance_id, snapshot_ts, session_id)
  WHERE user_obj_in_tempdb_MB IS NOT NULL
  GROUP BY ALL)
SELECT instance_id, CAST(snapshot_ts AS DATE) AS snapshot_date, min(login_name) AS login_name, count(*) AS snapshots,
       CAST(max(user_mb) AS BIGINT) AS peak_user_mb, CAST(avg(user_mb) AS DOUBLE) AS average_user_mb,
       CAST(max(internal_mb) AS BIGINT) AS peak_internal_mb
FROM held GROUP BY login, instance_id, CAST(snapshot_ts AS DATE)
