-- uses: latest_by_key
SELECT * EXCLUDE (device_id) FROM latest_by_key
