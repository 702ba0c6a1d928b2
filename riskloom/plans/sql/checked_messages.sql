WITH decoded AS MATERIALIZED (
    SELECT *, topic = 'news-ingestion' AS is_news,
           if(json_valid(value) AND regexp_matches(value, '^\s*\{'), value, NULL)::JSON AS body
    FROM (SELECT DISTINCT * FROM topic_messages)
)
SELECT *, CASE
    WHEN topic NOT IN ('news-ingestion', 'market-data') THEN 'ignored'
    WHEN body IS NULL THEN 'malformed'
    WHEN NOT list_has_all(json_keys(body), if(is_news,
        ['ticker', 'title', 'description', 'url', 'published_at', 'source', 'ingested_at'],
        ['ticker', 'date', 'open', 'high', 'low', 'close', 'volume', 'ingested_at'])) THEN 'missing_field'
    WHEN if(is_news, (body ->> 'url') IS NULL, (body ->> 'ticker') IS NULL OR (body ->> 'date') IS NULL) THEN 'null_key'
    WHEN list_bool_or([
        TRY_CAST(t[:19] AS TIMESTAMP) IS NULL
        OR NOT regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
        FOR t IN [body ->> 'ingested_at', if(is_news, body ->> 'published_at', NULL)] IF t IS NOT NULL
    ]) THEN 'bad_value'
    WHEN NOT is_news AND (
        list_bool_or([
            coalesce(isinf(TRY_CAST(p AS DOUBLE)), true)
            FOR p IN [body ->> 'open', body ->> 'high', body ->> 'low', body ->> 'close'] IF p IS NOT NULL
        ])
        OR coalesce(TRY_CAST(body ->> 'volume' AS BIGINT)::VARCHAR, '?') <> (body ->> 'volume')
        OR coalesce(TRY_CAST(body ->> 'date' AS DATE)::VARCHAR, '?') <> (body ->> 'date')
    ) THEN 'bad_value'
    WHEN length(body ->> 'ticker') > 10 OR is_news AND (
        length(body ->> 'url') > 500 OR length(body ->> 'source') > 100 OR length(body ->> 'author') > 200
    ) THEN 'too_long'
END AS reason
FROM decoded
