-- uses: checked_messages
WITH keyed AS (
    SELECT *, if(is_news, [body ->> 'url'], [body ->> 'ticker', body ->> 'date']) AS key FROM checked_messages
),
taken AS (SELECT [url] AS key FROM bronze_news UNION SELECT [ticker, date::VARCHAR] FROM bronze_market_data)
SELECT topic, partition_no, offset_no, is_news, body, CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN taken.key IS NOT NULL THEN 'duplicate'
    WHEN row_number() OVER (PARTITION BY reason, keyed.key ORDER BY arrived_at, partition_no, offset_no) > 1
        THEN 'duplicate'
    ELSE 'stored'
END AS outcome
FROM keyed LEFT JOIN taken ON taken.key = keyed.key
