-- uses: key_count_windowed
SELECT * FROM key_count_windowed
