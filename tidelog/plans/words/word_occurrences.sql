-- Every word of every line. A line with broken UTF-8 is read as hex, sequence by sequence, and each
-- stray byte becomes a space, which parts words just as U+FFFD does.
WITH lines AS (
    SELECT 'text_log' AS log_name, log_partition, log_offset,
        epoch_us(record_ts) // 1000 AS event_ms,
        lower(coalesce(try(decode(record_value)), decode(unhex(array_to_string(
            [
                if(length(bytes) = 2 AND bytes >= '80', '20', bytes)
                FOR bytes IN regexp_extract_all(
                    hex(record_value),
                    '(?:C[2-F]|D.)[89AB].|E.(?:[89AB].){2}|F[0-4](?:[89AB].){3}|..'
                )
            ],
            ''
        ))))) AS line
    FROM text_log
), split AS (
    SELECT *, regexp_extract_all(line, '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+') AS runs,
        if(line = '' OR NOT starts_with(line, runs[1]), [''] || runs, runs) AS words
    FROM lines
)
SELECT log_name, log_partition, log_offset, event_ms,
    event_ms // 60000 * 60000 AS window_start,
    event_ms // 3600000 * 3600000 AS hour_start,
    (generate_subscripts(words, 1) - 1)::INTEGER AS word_pos,
    unnest(words) AS word
FROM split
