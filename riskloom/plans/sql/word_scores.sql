-- The word model's scores for "articles" (key, title, description), which the including statement defines.
WITH words AS (
    SELECT key, lower(unnest(regexp_extract_all(
        left(if(description <> '', title || '. ' || description, title), 500), '[A-Za-z]+'))) AS token
    FROM articles
),
odds AS (
    SELECT key, exp(coalesce(sum(negative_weight), 0)) AS negative, exp(coalesce(sum(neutral_weight), 0)) AS neutral,
           exp(coalesce(sum(positive_weight), 0)) AS positive, negative + neutral + positive AS total,
           greatest(negative, neutral, positive) AS best
    FROM articles LEFT JOIN words USING (key) LEFT JOIN sentiment_weights USING (token)
    WHERE title IS NOT NULL
    GROUP BY key
)
SELECT key, positive / total - negative / total AS sentiment_score, positive / total AS positive_prob,
       neutral / total AS neutral_prob, negative / total AS negative_prob, best / total AS confidence,
       CASE best WHEN negative THEN 'Negative' WHEN neutral THEN 'Neutral' ELSE 'Positive' END AS label
FROM odds
