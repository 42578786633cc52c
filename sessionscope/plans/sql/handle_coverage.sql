-- Per instance, request and connection handles that find no SQL text or plan.
WITH r AS (SELECT DISTINCT * FROM requests), c AS (SELECT DISTINCT * FROM connections),
i AS (SELECT instance_id FROM r UNION SELECT instance_id FROM c)
SELECT i.instance_id,
  (SELECT count(*) FROM r WHERE r.instance_id = i.instance_id AND r.sql_handle IS NOT NULL) AS requests_with_sql_handle,
  (SELECT count(*) FROM r WHERE r.instance_id = i.instance_id AND r.sql_handle IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM sql_texts t WHERE t.instance_id = r.instance_id AND t.sql_handle = r.sql_handle)) AS requests_missing_text,
  (SELECT count(*) FROM r WHERE r.instance_id = i.instance_id AND r.plan_handle IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM query_plans p WHERE p.instance_id = r.instance_id AND p.plan_handle = r.plan_handle)) AS requests_missing_plan,
  (SELECT count(*) FROM c WHERE c.instance_id = i.instance_id AND c.most_recent_sql_handle IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM sql_texts t WHERE t.instance_id = c.instance_id AND t.sql_handle = c.most_recent_sql_handle)) AS connections_missing_text
FROM i
