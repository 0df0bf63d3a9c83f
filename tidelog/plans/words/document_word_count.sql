WITH split AS (
    SELECT doc_id, lower(text) AS line,
        regexp_extract_all(line, '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+') AS runs,
        if(line = '' OR NOT starts_with(line, runs[1]), [''] || runs, runs) AS words
    FROM documents
)
SELECT word, count(*) AS word_count, count(DISTINCT doc_id) AS document_count
FROM (SELECT doc_id, unnest(words) AS word FROM split)
GROUP BY word
