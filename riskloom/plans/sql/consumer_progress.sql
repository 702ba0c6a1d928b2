-- uses: routed_messages
WITH lines AS (
    FROM unnest(['news-ingestion', 'market-data']) topics (topic),
         unnest(['stored', 'duplicate', 'malformed', 'missing_field', 'null_key', 'bad_value', 'too_long']) o (outcome)
    UNION ALL
    SELECT 'other', 'ignored'
),
counted AS (
    SELECT if(outcome = 'ignored', 'other', topic) AS topic, outcome, count(*) AS found
    FROM routed_messages
    GROUP BY ALL
)
SELECT topic, outcome, coalesce(found, 0) AS messages, messages / sum(found) OVER (PARTITION BY topic) AS share
FROM lines LEFT JOIN counted USING (topic, outcome)
