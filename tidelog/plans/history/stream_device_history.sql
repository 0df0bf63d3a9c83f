-- uses: device_history
SELECT * FROM device_history
