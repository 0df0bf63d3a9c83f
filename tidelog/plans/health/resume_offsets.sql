-- Where reading continues, for the partitions that have a commit.
SELECT log_name, log_partition, max(next_offset) AS resume_offset FROM read_commits GROUP BY ALL
