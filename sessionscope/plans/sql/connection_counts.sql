-- Connections per folded login and program in each snapshot, ranked.
WITH rows AS (
  SELECT c.instance_id, c.snapshot_ts, c.connection_id, s.login_name, s.program_name
  FROM (SELECT DISTINCT * FROM connections) c
  JOIN (SELECT DISTINCT * FROM sessions) s
    ON s.instance_id = c.instance_id AND s.snapshot_ts = c.snapshot_ts AND s.session_id = c.session_id
  JOIN snapshots m ON m.instance_id = c.instance_id AND m.snapshot_ts = c.snapshot_ts
  WHERE s.is_user_process AND c.session_id IS DISTINCT FROM m.collector_session_id),
grouped AS (
  SELECT instance_id, snapshot_ts, lower(rtrim(login_name)) AS fl, lower(rtrim(program_name)) AS fp,
         min(login_name) AS login_name, min(program_name) AS program_name, count(*) AS connections_count
  FROM rows GROUP BY instance_id, snapshot_ts, lower(rtrim(login_name)), lower(rtrim(program_name)))
SELECT instance_id, snapshot_ts, login_name, program_name, connections_count,
       ROW_NUMBER() OVER (PARTITION BY instance_id, snapshot_ts
                          ORDER BY connections_count DESC, fl ASC, fp ASC NULLS FIRST) AS count_rank
FROM grouped
