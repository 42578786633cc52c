-- The running statement of each distinct request, cut from its batch by UTF-16 offsets.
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
  FROM cuts k)
SELECT r.instance_id, r.snapshot_ts, r.session_id, r.request_id,
       (SELECT st.sql_text FROM stmts st WHERE st.instance_id = r.instance_id AND st.sql_handle = r.sql_handle
          AND st.so = r.statement_start_offset AND st.eo = r.statement_end_offset) AS sql_text
FROM req r
