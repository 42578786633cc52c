-- CPU of each request since the reading before; the first reading counts whole.
WITH readings AS (SELECT DISTINCT * FROM request_samples),
before AS (
  SELECT r.*, (SELECT max(p.sample_ts) FROM readings p
               WHERE p.instance_id = r.instance_id AND p.session_key = r.session_key AND p.request_id = r.request_id
                 AND p.start_time = r.start_time AND p.sample_ts < r.sample_ts) AS previous_ts
  FROM readings r)
SELECT b.instance_id, b.session_key, b.request_id, b.start_time, b.sample_ts, b.previous_ts, b.login_name, b.command,
       b.cpu_time, b.cpu_time - coalesce(p.cpu_time, 0) AS cpu_used_ms
FROM before b LEFT JOIN readings p
  ON p.instance_id = b.instance_id AND p.session_key = b.session_key AND p.request_id = b.request_id
 AND p.start_time = b.start_time AND p.sample_ts = b.previous_ts
