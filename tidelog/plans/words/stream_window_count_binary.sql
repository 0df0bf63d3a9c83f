-- uses: stream_word_count_windowed
SELECT hex(word) || printf('%016X', window_start) AS key_hex,
    printf('%016X', word_count) AS value_hex, word, window_start, word_count
FROM stream_word_count_windowed
