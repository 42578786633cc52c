-- schema.object of the module each distinct request runs, via its batch's dbid and objectid.
WITH texts AS (
  SELECT instance_id, sql_handle, dbid, objectid FROM sql_texts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY instance_id, sql_handle
                             ORDER BY text DESC NULLS LAST, dbid DESC NULLS LAST, objectid DESC NULLS LAST) = 1)
SELECT r.instance_id, r.snapshot_ts, r.session_id, r.request_id,
       (SELECT o.schema_name || '.' || o.object_name FROM object_catalog o, texts t
        WHERE t.instance_id = r.instance_id AND t.sql_handle = r.sql_handle
          AND o.instance_id = r.instance_id AND o.dbid = t.dbid AND o.objectid = t.objectid) AS object_name
FROM (SELECT DISTINCT * FROM requests) r
