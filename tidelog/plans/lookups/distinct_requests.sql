-- Each request once, with open bounds made wider than any time.
SELECT DISTINCT request_id, store_name, lookup_key,
    coalesce(epoch_us(from_ts) // 1000, -9223372036854775807) AS from_ms,
    coalesce(epoch_us(to_ts) // 1000, 9223372036854775807) AS to_ms
FROM lookup_requests
