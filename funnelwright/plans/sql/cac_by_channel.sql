WITH weeks AS (
    SELECT
        channel,
        date_trunc('week', signup_date)::DATE AS signup_week,
        count(*) AS therapists_acquired,
        count(*) FILTER (insurance_accepted) AS insurance_accepting_signups,
        count(*) FILTER (active_6m) AS retained_6m_signups
    FROM signups
    GROUP BY ALL
)
SELECT
    channel,
    signup_week,
    usd AS total_spend_usd,
    weeks.* EXCLUDE (channel, signup_week),
    round(usd::DOUBLE / therapists_acquired, 2) AS cac_all,
    round(usd::DOUBLE / nullif(insurance_accepting_signups, 0), 2) AS cac_insurance_accepting,
    round(usd::DOUBLE / nullif(retained_6m_signups, 0), 2) AS cac_retained_6m,
    round(insurance_accepting_signups / therapists_acquired, 4) AS insurance_acceptance_rate,
    round(retained_6m_signups / therapists_acquired, 4) AS retention_rate_6m
FROM weeks, LATERAL (
    SELECT sum(spend_usd) AS usd
    FROM spend
    WHERE spend.channel = weeks.channel AND date_trunc('week', spend_date) = signup_week
)
