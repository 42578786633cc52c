-- Five sessions per snapshot using the most net user-object temp space.
WITH mb AS (
{session_temp_space_mb}
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY instance_id, snapshot_ts ORDER BY user_obj_in_tempdb_MB DESC, session_id) AS temp_rank
  FROM mb WHERE user_obj_in_tempdb_MB IS NOT NULL)
SELECT instance_id, snapshot_ts, CAST(temp_rank AS INTEGER) AS temp_rank, session_id,
       (SELECT max(s.login_name) FROM sessions s WHERE s.instance_id = ranked.instance_id
          AND s.snapshot_ts = ranked.snapshot_ts AND s.session_id = ranked.session_id) AS login_name,
       user_obj_in_tempdb_MB, internal_obj_in_tempdb_MB
FROM ranked WHERE temp_rank <= 5
