WITH shares AS (
    SELECT *, usd / count(*) OVER (PARTITION BY channel, monday) AS share
    FROM (SELECT *, date_trunc('week', signup_date) AS monday FROM signups)
    LEFT JOIN (
        SELECT channel, date_trunc('week', spend_date) AS monday, sum(spend_usd)::DOUBLE AS usd FROM spend GROUP BY ALL
    ) USING (channel, monday)
)
SELECT
    state,
    channel,
    count(*) AS signups,
    count(*) FILTER (active_6m AND insurance_accepted) AS retained_and_insurance,
    sum(share) AS allocated_spend_usd,
    sum(share) / count(*) AS cac_raw,
    sum(share) / nullif(retained_and_insurance, 0) AS cac_mission_adjusted
FROM shares
GROUP BY state, channel
