-- Stream records at or after their partition's resume offset, as delivered.
WITH stored AS (
    SELECT "partition", max("offset") + 1 AS next_offset FROM raw_log WHERE topic = 'transactions' GROUP BY ALL
)
SELECT b.key, b.value, b.topic, b."partition", b."offset", b."timestamp"
FROM bus_records b LEFT JOIN stored s ON s."partition" = b."partition"
WHERE b."offset" >= coalesce(s.next_offset, 0)
