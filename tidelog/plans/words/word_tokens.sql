-- uses: word_occurrences
SELECT log_partition, log_offset, word_pos, word FROM word_occurrences
