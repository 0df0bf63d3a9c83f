-- The usable records of the change log.
-- uses: decoded_documents
SELECT *, status = 'null_value' AS is_delete
FROM decoded_documents
WHERE log_name = 'last_seen_log' AND status <> 'malformed' AND record_key IS NOT NULL
