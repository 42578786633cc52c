-- Snapshots that landed more than an hour after they were taken.
SELECT instance_id, snapshot_ts, landed_at, (epoch_us(landed_at) - epoch_us(snapshot_ts)) // 1000000 AS lateness_seconds
FROM snapshots WHERE epoch_us(landed_at) - epoch_us(snapshot_ts) > 3600000000
