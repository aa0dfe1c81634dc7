WITH daily AS (
    SELECT channel, date_trunc('week', spend_date)::DATE + unnest(range(7))::INTEGER AS spent_on, spend_usd FROM spend
),
monthly AS (
    SELECT date_trunc('month', spent_on)::DATE AS cohort_month, channel, sum(spend_usd)::DOUBLE / 7 AS usd
    FROM daily
    GROUP BY ALL
)
SELECT
    cohort_month,
    channel,
    count(*) AS cohort_size,
    count(*) FILTER (active_6m AND insurance_accepted) AS retained_and_insurance,
    usd AS prorated_spend_usd,
    usd / cohort_size AS cac_all,
    usd / nullif(count(*) FILTER (insurance_accepted), 0) AS cac_insurance_accepting,
    usd / nullif(count(*) FILTER (active_6m), 0) AS cac_retained_6m,
    usd / nullif(retained_and_insurance, 0) AS cac_mission_adjusted
FROM (SELECT *, date_trunc('month', signup_date)::DATE AS cohort_month FROM signups)
LEFT JOIN monthly USING (cohort_month, channel)
GROUP BY cohort_month, channel, usd
