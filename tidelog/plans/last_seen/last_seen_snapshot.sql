-- One time per key of the current table.
-- uses: latest_by_key
SELECT record_key AS device_id, max(seen_ms) AS table_ms FROM latest_by_key GROUP BY record_key
