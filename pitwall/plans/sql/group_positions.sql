-- Each consumer group's last committed position in each partition.
SELECT group_name, topic, msg_partition, arg_max(next_offset, (committed_at, commit_id)) AS next_offset
FROM consumer_commits GROUP BY ALL
