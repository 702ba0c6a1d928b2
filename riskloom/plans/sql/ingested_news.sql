-- uses: routed_messages
WITH stored AS MATERIALIZED (SELECT body FROM routed_messages WHERE outcome = 'stored' AND is_news)
SELECT * EXCLUDE (id), false AS is_new FROM bronze_news WHERE url IS NOT NULL
UNION ALL
SELECT body ->> 'ticker', body ->> 'title', body ->> 'description', body ->> 'url',
       regexp_extract(body ->> 'published_at', '^.{19}(\.\d{1,6})?')::TIMESTAMP, body ->> 'source',
       if(list_contains(json_keys(body), 'author'), body ->> 'author', 'Unknown'),
       regexp_extract(body ->> 'ingested_at', '^.{19}(\.\d{1,6})?')::TIMESTAMP, true
FROM stored
