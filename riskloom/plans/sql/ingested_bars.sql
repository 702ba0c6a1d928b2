-- uses: routed_messages, clean_bars
WITH stored AS MATERIALIZED (SELECT body FROM routed_messages WHERE outcome = 'stored' AND NOT is_news)
SELECT * EXCLUDE (id), false AS is_new FROM clean_bars
UNION ALL
SELECT body ->> 'ticker', (body ->> 'date')::DATE,
       nullif((body ->> 'open')::DOUBLE, 'NaN'::DOUBLE), nullif((body ->> 'high')::DOUBLE, 'NaN'::DOUBLE),
       nullif((body ->> 'low')::DOUBLE, 'NaN'::DOUBLE), nullif((body ->> 'close')::DOUBLE, 'NaN'::DOUBLE),
       (body ->> 'volume')::BIGINT, regexp_extract(body ->> 'ingested_at', '^.{19}(\.\d{1,6})?')::TIMESTAMP, true
FROM stored
