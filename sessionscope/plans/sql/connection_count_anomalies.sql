-- Snapshots whose user connection total is more than three population deviations from the instance mean.
WITH n AS (
  SELECT m.instance_id, m.snapshot_ts,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM connections) c JOIN (SELECT DISTINCT * FROM sessions) s
            ON s.instance_id = c.instance_id AND s.snapshot_ts = c.snapshot_ts AND s.session_id = c.session_id
          WHERE c.instance_id = m.instance_id AND c.snapshot_ts = m.snapshot_ts AND s.is_user_process) AS connections
  FROM snapshots m),
st AS (SELECT instance_id, avg(connections) AS mu, stddev_pop(connections) AS sd FROM n GROUP BY instance_id)
SELECT n.instance_id, n.snapshot_ts, n.connections, (n.connections - st.mu) / st.sd AS z
FROM n JOIN st USING (instance_id) WHERE st.sd > 0 AND abs(n.connections - st.mu) > 3 * st.sd
