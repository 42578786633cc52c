-- Load of each instance's newest snapshot, put together from the single reports.
WITH newest AS (SELECT instance_id, max(snapshot_ts) AS snapshot_ts FROM snapshots GROUP BY instance_id),
cpu AS ({active_requests_by_cpu}), duration AS ({active_requests_by_duration}), idle AS ({idle_transactions}),
counts AS ({connection_counts}), sleeping AS ({sleeping_sessions}), heads AS ({head_blockers})
SELECT n.instance_id, n.snapshot_ts,
       (SELECT count(*) FROM cpu r WHERE r.instance_id = n.instance_id AND r.snapshot_ts = n.snapshot_ts) AS active_requests,
       (SELECT count(*) FROM idle r WHERE r.instance_id = n.instance_id AND r.snapshot_ts = n.snapshot_ts) AS idle_transactions,
       (SELECT CAST(coalesce(sum(r.connections_count), 0) AS BIGINT) FROM counts r
        WHERE r.instance_id = n.instance_id AND r.snapshot_ts = n.snapshot_ts) AS connections,
       (SELECT count(*) FROM sleeping r WHERE r.instance_id = n.instance_id AND r.snapshot_ts = n.snapshot_ts) AS sleeping_connections,
       (SELECT max(r.session_id) FROM cpu r WHERE r.instance_id = n.instance_id AND r.snapshot_ts = n.snapshot_ts AND r.cpu_rank = 1)
         AS top_cpu_session_id,
       (SELECT max(r.session_id) FROM duration r
        WHERE r.instance_id = n.instance_id AND r.snapshot_ts = n.snapshot_ts AND r.duration_rank = 1) AS longest_session_id,
       (SELECT max(r.login_name) FROM counts r WHERE r.instance_id = n.instance_id AND r.snapshot_ts = n.snapshot_ts AND r.count_rank = 1)
         AS top_login,
       (SELECT arg_min(r.head_session_id, (-r.blocked_sessions, r.head_session_id)) FROM heads r
        WHERE r.instance_id = n.instance_id AND r.snapshot_ts = n.snapshot_ts) AS head_session_id,
       (SELECT coalesce(max(r.blocked_sessions), 0) FROM heads r
        WHERE r.instance_id = n.instance_id AND r.snapshot_ts = n.snapshot_ts) AS blocked_sessions
FROM newest n
