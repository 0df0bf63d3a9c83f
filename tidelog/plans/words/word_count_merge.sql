-- uses: word_occurrences, resume_offsets
SELECT word, window_start, count(*) FILTER (log_offset < resume_offset) AS old_count,
    count(*) AS word_count,
    CASE old_count WHEN 0 THEN 'insert' WHEN word_count THEN 'keep' ELSE 'update' END
        AS merge_action
FROM word_occurrences LEFT JOIN resume_offsets USING (log_name, log_partition)
GROUP BY word, window_start
