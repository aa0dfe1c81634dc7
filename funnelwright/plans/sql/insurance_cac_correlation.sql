WITH observations AS (
    SELECT
        channel,
        any_value(cents) / count(*) AS cost,
        count(*) FILTER (insurance_accepted) / count(*) AS insured,
        count(*) FILTER (active_6m) / count(*) AS retained
    FROM (SELECT *, date_trunc('week', signup_date) AS monday FROM signups)
    JOIN (
        SELECT channel, date_trunc('week', spend_date) AS monday, sum(spend_usd * 100)::DOUBLE AS cents
        FROM spend
        WHERE spend_usd IS NOT NULL
        GROUP BY ALL
    ) USING (channel, monday)
    GROUP BY channel, monday
)
SELECT
    channel,
    count(*) AS weeks,
    if(count(DISTINCT cost) > 1 AND count(DISTINCT insured) > 1, corr(cost, insured), NULL) AS insurance_correlation,
    if(count(DISTINCT cost) > 1 AND count(DISTINCT retained) > 1, corr(cost, retained), NULL) AS retention_correlation
FROM observations
GROUP BY channel
