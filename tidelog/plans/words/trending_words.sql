-- uses: hourly_word_counts
WITH compared AS (
    SELECT now.*, coalesce(previous.word_count, 0) AS previous_count,
        now.word_count / (previous_count + 1) AS growth
    FROM hourly_word_counts now
    LEFT JOIN hourly_word_counts previous
        ON previous.word = now.word AND previous.hour_start = now.hour_start - 3600000
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, word))::INTEGER AS word_rank,
    word, word_count, previous_count, growth
FROM compared
WHERE word <> '' AND word_count >= 5 AND growth >= 2
QUALIFY word_rank <= 10
