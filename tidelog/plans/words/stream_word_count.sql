-- uses: count_binary_export
SELECT word, word_count, value_hex FROM count_binary_export
