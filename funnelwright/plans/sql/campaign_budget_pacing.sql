WITH planned AS (
    SELECT campaign, date_trunc('month', report_week)::DATE AS report_month, sum(weekly_budget_usd) AS budget
    FROM campaign_plan
    JOIN report_weeks ON (report_week >= first_week) IS NOT FALSE AND (report_week <= last_week) IS NOT FALSE
    GROUP BY ALL
),
actual AS (
    SELECT campaign, date_trunc('month', report_week)::DATE AS report_month, sum(spend_usd) AS spent
    FROM spend
    JOIN report_weeks ON report_week = date_trunc('week', spend_date)
    WHERE campaign IS NOT NULL
    GROUP BY ALL
)
SELECT
    campaign,
    report_month,
    coalesce(budget, 0) AS planned_usd,
    coalesce(spent, 0) AS actual_usd,
    actual_usd - planned_usd AS variance_usd,
    sum(variance_usd) OVER (PARTITION BY campaign ORDER BY report_month) AS cumulative_variance_usd
FROM planned
FULL JOIN actual USING (campaign, report_month)
