-- Stored modules behind running requests, with their request count and CPU, per instance.
WITH texts AS (
  SELECT instance_id, sql_handle, dbid, objectid FROM sql_texts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY instance_id, sql_handle
                             ORDER BY text DESC NULLS LAST, dbid DESC NULLS LAST, objectid DESC NULLS LAST) = 1),
named AS (
  SELECT r.instance_id, r.cpu_time, o.schema_name || '.' || o.object_name AS object_name
  FROM (SELECT DISTINCT * FROM requests) r
  JOIN texts t ON t.instance_id = r.instance_id AND t.sql_handle = r.sql_handle
  JOIN object_catalog o ON o.instance_id = r.instance_id AND o.dbid = t.dbid AND o.objectid = t.objectid)
SELECT instance_id, object_name, count(*) AS requests, CAST(sum(cpu_time) AS BIGINT) AS total_cpu_ms
FROM named WHERE object_name IS NOT NULL GROUP BY instance_id, object_name
