-- Ten SQL batches per instance with the most request CPU, with their text.
WITH h AS (
  SELECT instance_id, sql_handle, CAST(sum(cpu_time) AS BIGINT) AS total_cpu_ms, count(*) AS samples
  FROM (SELECT DISTINCT * FROM requests) WHERE sql_handle IS NOT NULL GROUP BY instance_id, sql_handle),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY instance_id ORDER BY total_cpu_ms DESC, sql_handle) AS cpu_rank FROM h)
SELECT instance_id, CAST(cpu_rank AS INTEGER) AS cpu_rank, sql_handle, total_cpu_ms, samples,
       (SELECT max(t.text) FROM sql_texts t WHERE t.instance_id = ranked.instance_id AND t.sql_handle = ranked.sql_handle) AS text
FROM ranked WHERE cpu_rank <= 10
