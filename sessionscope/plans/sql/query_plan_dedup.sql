-- One plan per instance and plan handle, the greatest.
SELECT instance_id, plan_handle, max(query_plan) AS query_plan FROM query_plans GROUP BY instance_id, plan_handle
