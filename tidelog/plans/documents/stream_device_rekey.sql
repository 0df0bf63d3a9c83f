-- uses: device_rekey
SELECT * FROM device_rekey
