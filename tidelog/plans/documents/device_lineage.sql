-- uses: decoded_documents
SELECT log_partition, log_offset, device_id, meta_text AS sent_meta_text,
    format('offset={},partition={},topic={}', log_offset, log_partition, topic) AS meta_text
FROM decoded_documents
WHERE log_name = 'device_log' AND status = 'ok'
