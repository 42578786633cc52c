-- Net temp space of each session in whole MB: pages of the session and of its tasks, less those freed.
-- NULL when the session has no task rows.
WITH per_task AS (
  SELECT instance_id, snapshot_ts, session_id,
         SUM(user_objects_alloc_page_count - user_objects_dealloc_page_count) AS user_pages,
         SUM(internal_objects_alloc_page_count - internal_objects_dealloc_page_count) AS internal_pages
  FROM task_space
  GROUP BY instance_id, snapshot_ts, session_id),
net AS (
  SELECT own.instance_id, own.snapshot_ts, own.session_id,
         own.user_objects_alloc_page_count - own.user_objects_dealloc_page_count + per_task.user_pages AS user_pages,
         own.internal_objects_alloc_page_count - own.internal_objects_dealloc_page_count + per_task.internal_pages AS internal_pages
  FROM session_space AS own LEFT JOIN per_task USING (instance_id, snapshot_ts, session_id))
SELECT instance_id, snapshot_ts, session_id,
       CAST(user_pages * 8 // 1024 AS BIGINT) AS user_obj_in_tempdb_MB,
       CAST(internal_pages * 8 // 1024 AS BIGINT) AS internal_obj_in_tempdb_MB
FROM net
