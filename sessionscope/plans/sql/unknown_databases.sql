-- Database ids used by sessions or requests that the catalog does not name.
WITH u AS (
  SELECT instance_id, database_id FROM (SELECT DISTINCT * FROM sessions)
  UNION ALL
  SELECT instance_id, database_id FROM (SELECT DISTINCT * FROM requests))
SELECT instance_id, database_id, count(*) AS uses FROM u
WHERE NOT EXISTS (SELECT 1 FROM db_catalog d WHERE d.instance_id = u.instance_id AND d.database_id = u.database_id)
GROUP BY instance_id, database_id
