WITH weekly_signups AS (
    SELECT
        channel,
        date_trunc('week', signup_date)::DATE AS report_week,
        count(*) AS everyone,
        count(*) FILTER (insurance_accepted) AS insured,
        count(*) FILTER (active_6m) AS retained
    FROM signups
    GROUP BY ALL
),
weekly_spend AS (
    SELECT channel, date_trunc('week', spend_date)::DATE AS report_week, sum(spend_usd) AS usd FROM spend GROUP BY ALL
)
SELECT
    channel,
    report_week,
    usd AS total_spend_usd,
    coalesce(everyone, 0) AS therapists_acquired,
    coalesce(insured, 0) AS insurance_accepting_signups,
    coalesce(retained, 0) AS retained_6m_signups,
    round(usd::DOUBLE / everyone, 2) AS cac_all,
    round(usd::DOUBLE / nullif(insured, 0), 2) AS cac_insurance_accepting,
    round(usd::DOUBLE / nullif(retained, 0), 2) AS cac_retained_6m
FROM weekly_signups
FULL JOIN weekly_spend USING (channel, report_week)
WHERE channel IS NOT NULL AND report_week IS NOT NULL
