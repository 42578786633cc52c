-- Query memory asked for, granted and still waited on per snapshot.
SELECT instance_id, snapshot_ts, count(*) AS grants, count(*) FILTER (WHERE granted_memory_kb IS NULL) AS waiting_grants,
       CAST(sum(requested_memory_kb) AS BIGINT) AS requested_kb, CAST(sum(COALESCE(granted_memory_kb, 0)) AS BIGINT) AS granted_kb,
       CAST(sum(ideal_memory_kb) AS BIGINT) AS ideal_kb
FROM (SELECT DISTINCT * FROM requests) WHERE requested_memory_kb IS NOT NULL GROUP BY instance_id, snapshot_ts
