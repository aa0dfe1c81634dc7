WITH observations AS (
    SELECT channel, ln(any_value(usd)) AS x, ln(count(*)) AS y
    FROM (SELECT *, date_trunc('week', signup_date) AS monday FROM signups)
    JOIN (
        SELECT channel, date_trunc('week', spend_date) AS monday, sum(spend_usd)::DOUBLE AS usd FROM spend GROUP BY ALL
    ) USING (channel, monday)
    WHERE usd > 0
    GROUP BY channel, monday
)
SELECT
    channel,
    count(*) AS weeks,
    if(weeks >= 8 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, covar_pop(x, y) / var_pop(x), NULL)
        AS elasticity,
    if(elasticity IS NULL, NULL, corr(x, y) ** 2) AS r_squared,
    if(elasticity > 0.01, exp(avg(x)) / (elasticity * exp(avg(y))), NULL) AS marginal_cac
FROM observations
GROUP BY channel
