-- Sleeping user sessions, other than the collector, that report open transactions.
SELECT DISTINCT s.instance_id, s.snapshot_ts, s.session_id, s.login_name, s.open_transaction_count,
       date_diff('second', s.login_time, s.snapshot_ts) AS idle_seconds
FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts
WHERE s.is_user_process AND lower(rtrim(s.status)) = 'sleeping' AND s.open_transaction_count > 0
  AND s.session_id IS DISTINCT FROM m.collector_session_id
