-- uses: stream_device_history_resume
SELECT * EXCLUDE (run_no) FROM stream_device_history_resume WHERE run_no = 2
