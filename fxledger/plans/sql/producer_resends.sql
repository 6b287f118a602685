-- Identical message texts landed at two or more positions.
SELECT min(id) AS first_id, any_value(object_id) AS object_id, any_value(object_type) AS object_type,
       CAST(count(*) AS BIGINT) AS copies, list_sort(list(id)) AS ids
FROM raw_log GROUP BY msg_value HAVING count(*) >= 2
