-- Share of user sessions per folded client program on each instance.
WITH u AS (SELECT * FROM (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s WHERE s.is_user_process)
SELECT instance_id, min(program_name) AS program_name, count(*) AS sessions,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM u u2 WHERE u2.instance_id = u.instance_id) AS share
FROM u GROUP BY instance_id, lower(rtrim(program_name))
