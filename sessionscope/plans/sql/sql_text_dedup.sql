-- One SQL text row per instance and handle: greatest text, then dbid, then objectid.
SELECT instance_id, sql_handle, text, dbid, objectid FROM sql_texts
QUALIFY ROW_NUMBER() OVER (PARTITION BY instance_id, sql_handle
                           ORDER BY text DESC NULLS LAST, dbid DESC NULLS LAST, objectid DESC NULLS LAST) = 1
