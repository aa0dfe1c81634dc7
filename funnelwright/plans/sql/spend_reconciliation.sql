WITH classified AS (
    SELECT
        *,
        CASE
            WHEN channel IS NULL OR spend_date IS NULL THEN 'unkeyed'
            WHEN EXISTS (
                FROM signups
                WHERE signups.channel = spend.channel
                    AND date_trunc('week', signup_date) = date_trunc('week', spend_date)
            ) THEN 'in_mart'
            ELSE 'no_signup'
        END AS fate
    FROM spend
)
SELECT
    channel,
    date_trunc('month', spend_date)::DATE AS spend_month,
    coalesce(sum(spend_usd), 0) AS source_usd,
    coalesce(sum(spend_usd) FILTER (fate = 'in_mart'), 0) AS in_mart_usd,
    coalesce(sum(spend_usd) FILTER (fate = 'no_signup'), 0) AS no_signup_usd,
    coalesce(sum(spend_usd) FILTER (fate = 'unkeyed'), 0) AS unkeyed_usd,
    count(*) - count(spend_usd) AS rows_without_amount
FROM classified
GROUP BY ALL
