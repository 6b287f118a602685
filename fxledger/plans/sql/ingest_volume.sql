-- Daily raw-log volume by topic and stored message type.
SELECT CAST(msg_dttm AS DATE) AS arrival_date, topic, object_type,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT object_id) AS BIGINT) AS objects,
       CAST(sum(octet_length(encode(msg_value))) AS BIGINT) AS bytes
FROM raw_log GROUP BY ALL
