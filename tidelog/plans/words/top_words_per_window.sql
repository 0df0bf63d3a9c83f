-- uses: hourly_word_counts
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY word_count DESC, word))::INTEGER
        AS word_rank,
    word, word_count, word_count / sum(word_count) OVER (PARTITION BY hour_start) AS share
FROM hourly_word_counts
WHERE word <> ''
QUALIFY word_rank <= 10
