WITH counted AS (SELECT *, count(*) AS deliveries FROM topic_messages GROUP BY ALL)
SELECT topic, partition_no, date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
       sum(deliveries - 1)::BIGINT AS redeliveries, sum(coalesce(strlen(value), 0))::BIGINT AS payload_bytes,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM counted
GROUP BY ALL
