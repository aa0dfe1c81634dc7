WITH weeks AS (
    SELECT channel, campaign, date_trunc('week', spend_date)::DATE AS spend_week, sum(spend_usd) AS weekly_spend_usd
    FROM spend
    WHERE channel IS NOT NULL AND campaign IS NOT NULL AND spend_date IS NOT NULL AND spend_usd IS NOT NULL
    GROUP BY ALL
),
medians AS (
    SELECT channel, campaign, median(weekly_spend_usd::DECIMAL(30, 4)) AS middle
    FROM weeks
    GROUP BY ALL
    HAVING count(*) >= 8
),
spreads AS (
    SELECT channel, campaign, middle, median(abs(weekly_spend_usd::DECIMAL(30, 4) - middle)) AS spread
    FROM weeks
    JOIN medians USING (channel, campaign)
    GROUP BY ALL
)
SELECT weeks.*, middle::DOUBLE AS median_usd, spread::DOUBLE AS deviation_usd
FROM weeks
JOIN spreads USING (channel, campaign)
WHERE abs(weekly_spend_usd::DECIMAL(30, 4) - middle) > 5 * spread
