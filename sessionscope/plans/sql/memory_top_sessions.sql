-- The ten session rows with the most memory on each instance.
SELECT instance_id, CAST(mem_rank AS INTEGER) AS mem_rank, snapshot_ts, session_id, login_name, memory_usage_gb FROM (
  SELECT instance_id, snapshot_ts, session_id, login_name, CAST(memory_usage AS DOUBLE) / 131072 AS memory_usage_gb,
         ROW_NUMBER() OVER (PARTITION BY instance_id ORDER BY memory_usage DESC, snapshot_ts, session_id) AS mem_rank
  FROM (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s)
WHERE mem_rank <= 10
