WITH expected AS (
    SELECT channel, campaign, report_week AS spend_week, TRUE AS is_expected
    FROM campaign_plan
    JOIN report_weeks ON (report_week >= first_week) IS NOT FALSE AND (report_week <= last_week) IS NOT FALSE
),
billed AS (
    SELECT channel, campaign, date_trunc('week', spend_date)::DATE AS spend_week, count(*) AS bills
    FROM spend
    GROUP BY ALL
)
SELECT
    channel,
    campaign,
    spend_week,
    coalesce(bills, 0) AS row_count,
    CASE
        WHEN is_expected IS NULL THEN 'unexpected'
        WHEN bills IS NULL THEN 'missing'
        WHEN bills > 1 THEN 'duplicate'
    END AS problem
FROM expected
FULL JOIN billed USING (channel, campaign, spend_week)
WHERE problem IS NOT NULL
