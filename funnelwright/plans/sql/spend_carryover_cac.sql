WITH weekly_spend AS (
    SELECT channel, date_trunc('week', spend_date)::DATE AS report_week, sum(spend_usd) AS usd FROM spend GROUP BY ALL
),
weekly_signups AS (
    SELECT channel, date_trunc('week', signup_date)::DATE AS report_week, count(*) AS n FROM signups GROUP BY ALL
),
weeks AS (
    SELECT channel, report_week, coalesce(usd, 0) AS total_spend_usd, coalesce(n, 0) AS signups
    FROM (FROM accepted, report_weeks)
    LEFT JOIN weekly_spend USING (channel, report_week)
    LEFT JOIN weekly_signups USING (channel, report_week)
)
SELECT *, effective_spend_usd / nullif(weeks.signups, 0) AS carryover_cac
FROM weeks, LATERAL (
    SELECT
        sum(0.7 * pow(0.3, (weeks.report_week - past.report_week) / 7) * past.total_spend_usd::DOUBLE)
            AS effective_spend_usd
    FROM weeks AS past
    WHERE past.channel = weeks.channel AND past.report_week <= weeks.report_week
)
