-- uses: hourly_word_counts
SELECT hour_start, sum(word_count)::BIGINT AS word_count, count(*) AS distinct_words,
    count(*) FILTER (is_new) AS new_words,
    (sum(count(*) FILTER (is_new)) OVER (ORDER BY hour_start))::BIGINT AS vocabulary_size
FROM (
    SELECT *, hour_start = min(hour_start) OVER (PARTITION BY word) AS is_new
    FROM hourly_word_counts
)
GROUP BY hour_start
