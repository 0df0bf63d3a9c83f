-- uses: graced_occurrences
SELECT word, window_start, count(*) FILTER (kept) AS kept_count,
    count(*) FILTER (NOT kept) AS dropped_count
FROM graced_occurrences
GROUP BY ALL
