-- uses: last_seen_asof_join
SELECT * FROM last_seen_asof_join
