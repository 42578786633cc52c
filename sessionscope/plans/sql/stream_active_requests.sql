-- Streaming form: equals the batch report over every listed snapshot.
SELECT * FROM ({active_requests}) AS report
