-- Handles behind more than 1% of an instance's requests that carry a handle (exact counts).
WITH r AS (SELECT DISTINCT * FROM requests WHERE sql_handle IS NOT NULL),
h AS (SELECT instance_id, sql_handle, count(*) AS est_requests FROM r GROUP BY ALL)
SELECT * FROM h WHERE est_requests > 0.01 * (SELECT count(*) FROM r WHERE r.instance_id = h.instance_id)
