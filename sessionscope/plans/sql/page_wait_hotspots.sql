-- Pages most waited on per instance, with the type from the newest version-15+ snapshot naming them.
WITH w AS (
  SELECT instance_id,
         COALESCE(TRY_CAST(split_part(page_resource, ':', 1) AS INTEGER), 0) AS db_id,
         COALESCE(TRY_CAST(split_part(page_resource, ':', 2) AS INTEGER), 0) AS file_id,
         COALESCE(TRY_CAST(split_part(page_resource, ':', 3) AS INTEGER), 0) AS page_id
  FROM (SELECT DISTINCT * FROM requests))
SELECT instance_id, db_id, file_id, page_id, count(*) AS waits,
       (SELECT p.page_type_desc FROM page_catalog p JOIN snapshots m
          ON m.instance_id = p.instance_id AND m.snapshot_ts = p.snapshot_ts AND m.major_version >= 15
        WHERE p.instance_id = w.instance_id AND p.db_id = w.db_id AND p.file_id = w.file_id AND p.page_id = w.page_id
        ORDER BY p.snapshot_ts DESC LIMIT 1) AS page_type_desc
FROM w WHERE NOT (db_id = 0 AND file_id = 0 AND page_id = 0)
GROUP BY instance_id, db_id, file_id, page_id
