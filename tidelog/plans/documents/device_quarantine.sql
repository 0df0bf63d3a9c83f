-- uses: decoded_documents
SELECT log_partition, log_offset,
    CASE
        WHEN status <> 'ok' THEN status
        WHEN device_id IS NULL THEN 'null_id'
        WHEN record_key IS NULL THEN 'null_key'
    END AS reason,
    record_key, hex(record_value) AS value_hex
FROM decoded_documents
WHERE log_name = 'device_log' AND reason IS NOT NULL
