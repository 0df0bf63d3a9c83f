-- The records of the device log that are events, with their minute.
-- uses: decoded_documents
SELECT *, event_ms // 60000 * 60000 AS window_start, coalesce(sent_last_seen_ms, 0) AS own_seen_ms
FROM decoded_documents
WHERE log_name = 'device_log' AND device_id IS NOT NULL AND record_key IS NOT NULL
