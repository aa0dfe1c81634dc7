WITH channels AS (
    SELECT
        channel,
        (SELECT sum(spend_usd) FROM spend WHERE spend.channel = signups.channel) AS total_spend_usd,
        count(*) AS total_signups,
        count(*) FILTER (insurance_accepted) AS insurance_accepting,
        count(*) FILTER (active_6m) AS retained_6m,
        count(*) FILTER (active_6m AND insurance_accepted) AS retained_and_insurance
    FROM signups
    GROUP BY channel
)
SELECT
    channels.*,
    round(raw_cost) AS cac_raw,
    round(total_spend_usd::DOUBLE / nullif(insurance_accepting, 0)) AS cac_insurance_adjusted,
    round(mission_cost) AS cac_mission_adjusted,
    round(insurance_accepting / total_signups, 4) AS insurance_acceptance_rate,
    round(retained_6m / total_signups, 4) AS retention_rate_6m,
    round(mission_cost / nullif(raw_cost, 0), 2) AS cac_inflation_factor
FROM channels, LATERAL (
    SELECT
        total_spend_usd::DOUBLE / total_signups AS raw_cost,
        total_spend_usd::DOUBLE / nullif(retained_and_insurance, 0) AS mission_cost
)
