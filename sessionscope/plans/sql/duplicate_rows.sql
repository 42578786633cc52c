-- Exact re-delivered rows per table and snapshot.
SELECT 'sessions' AS table_name, instance_id, snapshot_ts, CAST(count(*) - count(DISTINCT s) AS BIGINT) AS extra_rows
FROM sessions s GROUP BY instance_id, snapshot_ts HAVING count(*) > count(DISTINCT s)
UNION ALL
SELECT 'requests', instance_id, snapshot_ts, CAST(count(*) - count(DISTINCT r) AS BIGINT)
FROM requests r GROUP BY instance_id, snapshot_ts HAVING count(*) > count(DISTINCT r)
UNION ALL
SELECT 'connections', instance_id, snapshot_ts, CAST(count(*) - count(DISTINCT c) AS BIGINT)
FROM connections c GROUP BY instance_id, snapshot_ts HAVING count(*) > count(DISTINCT c)
