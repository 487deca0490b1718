WITH ends AS (SELECT topic, "partition", max("offset") AS last_offset, min("offset") AS first_offset FROM raw_records GROUP BY ALL),
commits AS (SELECT * FROM reader_commits
            QUALIFY row_number() OVER (PARTITION BY reader, topic, topic_partition ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1)
SELECT r.reader, topic, ends."partition", last_offset, next_offset AS committed_offset,
       greatest(last_offset + 1 - coalesce(next_offset, first_offset), 0) AS lag
FROM (SELECT DISTINCT reader, topic FROM reader_commits) r JOIN ends USING (topic)
LEFT JOIN commits ON commits.reader = r.reader AND commits.topic = ends.topic AND topic_partition = ends."partition"
