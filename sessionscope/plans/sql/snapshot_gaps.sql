-- Gaps between consecutive snapshots longer than twice the instance's lower-median interval.
WITH o AS (
  SELECT instance_id, snapshot_ts, lead(snapshot_ts) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS nxt
  FROM snapshots),
iv AS (SELECT instance_id, snapshot_ts AS gap_start, nxt AS gap_end, epoch_us(nxt) - epoch_us(snapshot_ts) AS us
       FROM o WHERE nxt IS NOT NULL),
med AS (
  SELECT instance_id, us AS median FROM (
    SELECT instance_id, us, ROW_NUMBER() OVER (PARTITION BY instance_id ORDER BY us) AS k,
           count(*) OVER (PARTITION BY instance_id) AS n FROM iv)
  WHERE n >= 2 AND k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT iv.instance_id, gap_start, gap_end, us // 1000000 AS gap_seconds
FROM iv JOIN med USING (instance_id) WHERE us > 2 * median
