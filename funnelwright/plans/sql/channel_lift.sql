WITH rates AS (
    SELECT
        channel,
        count(*) AS signups,
        count(*) FILTER (insurance_accepted) / count(*) AS insurance_rate,
        count(*) FILTER (active_6m) / count(*) AS retention_rate
    FROM signups
    GROUP BY channel
)
SELECT
    *,
    insurance_rate / (SELECT nullif(insurance_rate, 0) FROM rates WHERE channel = 'paid_search') - 1 AS insurance_lift,
    retention_rate / (SELECT nullif(retention_rate, 0) FROM rates WHERE channel = 'paid_search') - 1 AS retention_lift
FROM rates
