-- The four temp page counters summed over each session's tasks.
SELECT instance_id, snapshot_ts, session_id,
       CAST(SUM(user_objects_alloc_page_count) AS BIGINT) AS user_alloc,
       CAST(SUM(user_objects_dealloc_page_count) AS BIGINT) AS user_dealloc,
       CAST(SUM(internal_objects_alloc_page_count) AS BIGINT) AS internal_alloc,
       CAST(SUM(internal_objects_dealloc_page_count) AS BIGINT) AS internal_dealloc
FROM (SELECT DISTINCT * FROM task_space)
GROUP BY instance_id, snapshot_ts, session_id
