-- Sessions whose open-transaction counter differs from their number of transaction rows.
WITH s AS (
  SELECT s.*, (SELECT count(*) FROM (SELECT DISTINCT * FROM session_transactions) x
               WHERE x.instance_id = s.instance_id AND x.snapshot_ts = s.snapshot_ts AND x.session_id = s.session_id) AS n
  FROM (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s)
SELECT instance_id, snapshot_ts, session_id, open_transaction_count AS counter, n AS transaction_rows
FROM s WHERE open_transaction_count <> n
