-- uses: distinct_requests, word_count_windowed
SELECT request_id, lookup_key, count(word) AS window_count,
    coalesce(sum(word_count), 0)::BIGINT AS word_count
FROM distinct_requests
LEFT JOIN word_count_windowed ON word = lookup_key AND window_start BETWEEN from_ms AND to_ms
WHERE store_name = 'word'
GROUP BY request_id, lookup_key
