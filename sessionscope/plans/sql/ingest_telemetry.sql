-- Rows read, re-deliveries, orphans and rows kept per fact table and snapshot date.
WITH counts AS (
SELECT 'sessions' AS table_name, a.snapshot_date, a.rows_read, a.duplicates, COALESCE(o.orphans, 0) AS orphans
FROM (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS rows_read, count(*) - count(DISTINCT x) AS duplicates
      FROM sessions x GROUP BY 1) a
LEFT JOIN (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS orphans FROM (SELECT DISTINCT * FROM sessions) d
           WHERE NOT EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = d.instance_id AND m.snapshot_ts = d.snapshot_ts)
           GROUP BY 1) o USING (snapshot_date)
UNION ALL
SELECT 'requests' AS table_name, a.snapshot_date, a.rows_read, a.duplicates, COALESCE(o.orphans, 0) AS orphans
FROM (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS rows_read, count(*) - count(DISTINCT x) AS duplicates
      FROM requests x GROUP BY 1) a
LEFT JOIN (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS orphans FROM (SELECT DISTINCT * FROM requests) d
           WHERE NOT EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = d.instance_id AND m.snapshot_ts = d.snapshot_ts)
          OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.instance_id = d.instance_id AND s.snapshot_ts = d.snapshot_ts AND s.session_id = d.session_id)
           GROUP BY 1) o USING (snapshot_date)
UNION ALL
SELECT 'connections' AS table_name, a.snapshot_date, a.rows_read, a.duplicates, COALESCE(o.orphans, 0) AS orphans
FROM (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS rows_read, count(*) - count(DISTINCT x) AS duplicates
      FROM connections x GROUP BY 1) a
LEFT JOIN (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS orphans FROM (SELECT DISTINCT * FROM connections) d
           WHERE NOT EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = d.instance_id AND m.snapshot_ts = d.snapshot_ts)
          OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.instance_id = d.instance_id AND s.snapshot_ts = d.snapshot_ts AND s.session_id = d.session_id)
           GROUP BY 1) o USING (snapshot_date)
UNION ALL
SELECT 'session_space' AS table_name, a.snapshot_date, a.rows_read, a.duplicates, COALESCE(o.orphans, 0) AS orphans
FROM (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS rows_read, count(*) - count(DISTINCT x) AS duplicates
      FROM session_space x GROUP BY 1) a
LEFT JOIN (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS orphans FROM (SELECT DISTINCT * FROM session_space) d
           WHERE NOT EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = d.instance_id AND m.snapshot_ts = d.snapshot_ts)
           GROUP BY 1) o USING (snapshot_date)
UNION ALL
SELECT 'task_space' AS table_name, a.snapshot_date, a.rows_read, a.duplicates, COALESCE(o.orphans, 0) AS orphans
FROM (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS rows_read, count(*) - count(DISTINCT x) AS duplicates
      FROM task_space x GROUP BY 1) a
LEFT JOIN (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS orphans FROM (SELECT DISTINCT * FROM task_space) d
           WHERE NOT EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = d.instance_id AND m.snapshot_ts = d.snapshot_ts)
           GROUP BY 1) o USING (snapshot_date)
UNION ALL
SELECT 'session_transactions' AS table_name, a.snapshot_date, a.rows_read, a.duplicates, COALESCE(o.orphans, 0) AS orphans
FROM (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS rows_read, count(*) - count(DISTINCT x) AS duplicates
      FROM session_transactions x GROUP BY 1) a
LEFT JOIN (SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS orphans FROM (SELECT DISTINCT * FROM session_transactions) d
           WHERE NOT EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = d.instance_id AND m.snapshot_ts = d.snapshot_ts)
          OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.instance_id = d.instance_id AND s.snapshot_ts = d.snapshot_ts AND s.session_id = d.session_id)
           GROUP BY 1) o USING (snapshot_date))
SELECT table_name, snapshot_date, rows_read, duplicates, orphans, rows_read - duplicates - orphans AS rows_kept FROM counts
