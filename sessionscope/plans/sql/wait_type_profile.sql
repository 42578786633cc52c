-- Share of waiting requests by wait type per instance and day.
WITH w AS (SELECT instance_id, CAST(snapshot_ts AS DATE) AS snapshot_date, wait_type
           FROM (SELECT DISTINCT * FROM requests) WHERE wait_type IS NOT NULL)
SELECT instance_id, snapshot_date, wait_type, count(*) AS waiting_requests,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM w w2 WHERE w2.instance_id = w.instance_id AND w2.snapshot_date = w.snapshot_date) AS share
FROM w GROUP BY instance_id, snapshot_date, wait_type
