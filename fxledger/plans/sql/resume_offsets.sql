-- Next offset per partition of topic 'transactions' over 400 partitions.
WITH stored AS (
    SELECT "partition", max("offset") + 1 AS next_offset FROM raw_log WHERE topic = 'transactions' GROUP BY ALL
),
every AS (SELECT CAST(range AS INTEGER) AS "partition" FROM range(400))
SELECT CAST(coalesce(e."partition", s."partition") AS INTEGER) AS "partition",
       CAST(coalesce(s.next_offset, 0) AS BIGINT) AS next_offset
FROM every e FULL JOIN stored s ON e."partition" = s."partition"
