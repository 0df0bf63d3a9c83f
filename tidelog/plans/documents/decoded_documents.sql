-- Every record of the two JSON logs with its status and document. Text after an object is cut at
-- the last closing brace, so it must not hold one itself.
WITH parsed AS (
    SELECT *,
        epoch_us(record_ts) // 1000 AS event_ms,
        trim(try(decode(record_value)), e' \t\r\n') AS text,
        try_cast(regexp_extract(text, '(?s)^\{.*\}') AS JSON) AS doc
    FROM (
        SELECT 'device_log' AS log_name, * FROM device_log
        UNION ALL BY NAME
        SELECT 'last_seen_log' AS log_name, * FROM last_seen_log
    )
), typed AS (
    SELECT *,
        list_transform(
            json_extract(doc, [
                '$.count', '$.timestamp',
                '$.history.lastSeenTimestamp', '$.history.windowStartTime',
                '$.history.deviceCountInWindow', '$.history.deviceBlockCountInWindow'
            ]),
            lambda leaf: CASE
                WHEN coalesce(json_type(leaf), 'NULL') = 'NULL' THEN 0
                WHEN json_type(leaf) = 'DOUBLE' THEN try_cast(trunc(leaf::DOUBLE) AS BIGINT)
                WHEN regexp_full_match(leaf ->> '$', '[-+]?\d+')
                    THEN try_cast(leaf ->> '$' AS BIGINT)
            END
        ) AS numbers,
        coalesce(json_type(doc, '$.history'), 'NULL') AS history_type,
        coalesce(json_type(doc, '$.meta'), 'NULL') AS meta_type,
        CASE
            WHEN record_value IS NULL OR text = 'null' THEN 'null_value'
            WHEN doc IS NOT NULL
                AND list_count(numbers) = 6
                AND try_cast(numbers[5] AS INTEGER) IS NOT NULL
                AND try_cast(numbers[6] AS INTEGER) IS NOT NULL
                AND history_type IN ('OBJECT', 'NULL')
                AND meta_type IN ('OBJECT', 'NULL')
                AND NOT list_has_any(
                    json_type(doc, ['$.id', '$.action']) || json_type(doc, '$.meta.*'),
                    ['OBJECT', 'ARRAY']
                )
                THEN 'ok'
            ELSE 'malformed'
        END AS status,
        status = 'ok' AND history_type = 'OBJECT' AS has_history
    FROM parsed
)
SELECT log_name, log_partition, log_offset, topic, record_key, record_value, event_ms, status, doc,
    if(status = 'ok', doc ->> 'id', NULL) AS device_id,
    if(status = 'ok', doc ->> 'action', NULL) AS device_action,
    if(status = 'ok', numbers[1], NULL) AS payload_count,
    if(status = 'ok', numbers[2], NULL) AS payload_ms,
    if(has_history, numbers[3], NULL) AS sent_last_seen_ms,
    if(has_history, numbers[4], NULL) AS sent_window_start,
    if(has_history, numbers[5], NULL)::INTEGER AS sent_device_count,
    if(has_history, numbers[6], NULL)::INTEGER AS sent_block_count,
    if(
        status = 'ok' AND meta_type = 'OBJECT',
        list_sort(list_zip(json_keys(doc, '$.meta'), doc ->> '$.meta.*')),
        NULL
    ) AS meta,
    array_to_string([entry[1] || '=' || coalesce(entry[2], 'null') FOR entry IN meta], ',')
        AS meta_text
FROM typed
