WITH weeks AS (
    SELECT
        channel,
        date_trunc('week', signup_date)::DATE AS signup_week,
        count(*) FILTER (loaded_at < date_trunc('week', signup_date) + INTERVAL 21 DAY) AS first_signups,
        count(*) AS final_signups
    FROM signups
    WHERE channel IS NOT NULL AND signup_date IS NOT NULL
    GROUP BY channel, signup_week
)
SELECT
    *,
    first_spend_usd::DOUBLE / nullif(first_signups, 0) AS first_cac,
    final_spend_usd::DOUBLE / final_signups AS final_cac,
    final_cac / nullif(first_cac, 0) - 1 AS drift
FROM weeks, LATERAL (
    SELECT sum(spend_usd) FILTER (loaded_at < signup_week + 21) AS first_spend_usd, sum(spend_usd) AS final_spend_usd
    FROM spend
    WHERE spend.channel = weeks.channel AND date_trunc('week', spend_date) = signup_week
)
