-- uses: graced_occurrences, resume_offsets
SELECT word, window_start, count(*) FILTER (log_offset < resume_offset) AS count_at_stop,
    count(*) AS word_count
FROM graced_occurrences LEFT JOIN resume_offsets USING (log_name, log_partition)
WHERE kept
GROUP BY ALL
