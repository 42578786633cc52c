-- Active requests of one login, any session kind.
WITH
req AS (SELECT DISTINCT * FROM requests),
ses AS (SELECT DISTINCT * FROM sessions),
texts AS (
  SELECT instance_id, sql_handle, text, dbid, objectid FROM sql_texts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY instance_id, sql_handle
                             ORDER BY text DESC NULLS LAST, dbid DESC NULLS LAST, objectid DESC NULLS LAST) = 1),
plans AS (
  SELECT instance_id, plan_handle, query_plan FROM query_plans
  QUALIFY ROW_NUMBER() OVER (PARTITION BY instance_id, plan_handle ORDER BY query_plan DESC NULLS LAST) = 1),
chars AS (
  SELECT instance_id, sql_handle, i, c, w,
         SUM(w) OVER (PARTITION BY instance_id, sql_handle ORDER BY i) - w AS b
  FROM (SELECT instance_id, sql_handle, unnest(l) AS c, generate_subscripts(l, 1) AS i,
               CASE WHEN unicode(unnest(l)) > 65535 THEN 4 ELSE 2 END AS w
        FROM (SELECT instance_id, sql_handle, string_split(text, '') AS l FROM texts WHERE text IS NOT NULL))),
text_bytes AS (
  SELECT instance_id, sql_handle, COALESCE((SELECT SUM(w) FROM chars c
      WHERE c.instance_id = t.instance_id AND c.sql_handle = t.sql_handle), 0) AS total
  FROM texts t WHERE text IS NOT NULL),
cuts AS (
  SELECT DISTINCT r.instance_id, r.sql_handle, r.statement_start_offset AS so, r.statement_end_offset AS eo,
         (r.statement_start_offset // 2) * 2 AS lo,
         CASE WHEN r.statement_end_offset = -1 THEN tb.total ELSE (r.statement_end_offset // 2) * 2 + 2 END AS hi
  FROM req r JOIN text_bytes tb ON tb.instance_id = r.instance_id AND tb.sql_handle = r.sql_handle
  WHERE r.statement_start_offset IS NOT NULL AND r.statement_end_offset IS NOT NULL),
stmts AS (
  SELECT k.instance_id, k.sql_handle, k.so, k.eo,
    CASE WHEN k.lo < 0 OR k.hi < k.lo THEN NULL
         WHEN EXISTS (SELECT 1 FROM chars c WHERE c.instance_id = k.instance_id AND c.sql_handle = k.sql_handle
                      AND c.w = 4 AND (c.b + 2 = k.lo OR c.b + 2 = k.hi)) THEN NULL
         ELSE COALESCE((SELECT string_agg(c.c, '' ORDER BY c.i) FROM chars c
                        WHERE c.instance_id = k.instance_id AND c.sql_handle = k.sql_handle
                          AND c.b >= k.lo AND c.b + c.w <= k.hi), '') END AS sql_text
  FROM cuts k),
report AS (
  SELECT r.instance_id, r.snapshot_ts, r.session_id, r.request_id, s.host_name, s.login_name,
    (SELECT d.db_name FROM db_catalog d WHERE d.instance_id = r.instance_id AND d.database_id = r.database_id) AS db_name,
    r.status, r.command,
    CAST(date_diff('second', r.start_time, r.snapshot_ts) // 3600 AS VARCHAR) || ' hour(s), '
      || CAST((date_diff('second', r.start_time, r.snapshot_ts) % 3600) // 60 AS VARCHAR) || 'min, '
      || CAST(date_diff('second', r.start_time, r.snapshot_ts) % 60 AS VARCHAR) || ' sec' AS running_time,
    r.cpu_time, r.blocking_session_id AS blk_by, r.open_transaction_count AS open_tran_count,
    r.wait_type, r.wait_resource,
    CASE WHEN m.major_version >= 15 THEN (
      SELECT p.page_type_desc FROM page_catalog p
      WHERE p.instance_id = r.instance_id AND p.snapshot_ts = r.snapshot_ts
        AND p.db_id = COALESCE(TRY_CAST(split_part(r.page_resource, ':', 1) AS INTEGER), 0)
        AND p.file_id = COALESCE(TRY_CAST(split_part(r.page_resource, ':', 2) AS INTEGER), 0)
        AND p.page_id = COALESCE(TRY_CAST(split_part(r.page_resource, ':', 3) AS INTEGER), 0)) END AS page_type_desc,
    (SELECT o.schema_name || '.' || o.object_name FROM object_catalog o
      WHERE o.instance_id = r.instance_id AND o.dbid = t.dbid AND o.objectid = t.objectid) AS object_name,
    s.program_name,
    (SELECT p.query_plan FROM plans p WHERE p.instance_id = r.instance_id AND p.plan_handle = r.plan_handle) AS query_plan,
    (SELECT st.sql_text FROM stmts st WHERE st.instance_id = r.instance_id AND st.sql_handle = r.sql_handle
       AND st.so = r.statement_start_offset AND st.eo = r.statement_end_offset) AS sql_text,
    r.sql_handle, r.requested_memory_kb, r.granted_memory_kb, r.ideal_memory_kb, r.query_cost,
    ss.user_obj_in_tempdb_MB, ss.internal_obj_in_tempdb_MB,
    r.start_time, r.percent_complete,
    CAST((r.estimated_completion_time // 1000) // 3600 AS VARCHAR) || ' hour(s), '
      || CAST(((r.estimated_completion_time // 1000) % 3600) // 60 AS VARCHAR) || 'min, '
      || CAST((r.estimated_completion_time // 1000) % 60 AS VARCHAR) || ' sec' AS est_time_to_go,
    r.snapshot_ts + to_seconds(r.estimated_completion_time // 1000) AS est_completion_time,
    date_diff('second', r.start_time, r.snapshot_ts) AS running_seconds
  FROM req r
  JOIN ses s ON s.instance_id = r.instance_id AND s.snapshot_ts = r.snapshot_ts AND s.session_id = r.session_id
  JOIN snapshots m ON m.instance_id = r.instance_id AND m.snapshot_ts = r.snapshot_ts
  LEFT JOIN texts t ON t.instance_id = r.instance_id AND t.sql_handle = r.sql_handle
  LEFT JOIN ({session_temp_space_mb}) ss
    ON ss.instance_id = r.instance_id AND ss.snapshot_ts = r.snapshot_ts AND ss.session_id = r.session_id
  WHERE lower(rtrim(s.login_name)) = lower(rtrim('SVC_ORDERS ')))
SELECT * FROM report
