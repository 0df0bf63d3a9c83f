-- What approx_seen_before estimates.
-- uses: stream_device_history_resume
SELECT device_id, count(*) FILTER (run_no = 2) AS new_events, bool_or(run_no = 1) AS seen_before
FROM stream_device_history_resume
GROUP BY device_id
HAVING new_events > 0
