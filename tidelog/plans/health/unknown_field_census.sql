-- uses: decoded_documents
WITH readable AS (
    SELECT * FROM decoded_documents WHERE log_name = 'device_log' AND status = 'ok'
), members AS (
    SELECT event_ms, 'document' AS field_level, unnest(list_distinct(json_keys(doc))) AS field_name
    FROM readable
    UNION ALL
    SELECT event_ms, 'history', unnest(list_distinct(json_keys(doc, '$.history'))) FROM readable
)
SELECT field_level, field_name, count(*) AS record_count, min(event_ms) AS first_ms,
    max(event_ms) AS last_ms
FROM members
WHERE CASE field_level
    WHEN 'document' THEN field_name NOT IN ('id', 'action', 'count', 'timestamp', 'history', 'meta')
    ELSE field_name NOT IN (
        'deviceCountInWindow', 'deviceBlockCountInWindow', 'lastSeenTimestamp', 'windowStartTime'
    )
END
GROUP BY ALL
