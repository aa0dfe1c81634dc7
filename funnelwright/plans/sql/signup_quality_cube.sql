SELECT *, insurance_accepting / signups AS insurance_acceptance_rate, retained_6m / signups AS retention_rate_6m
FROM (
    SELECT
        time_grain,
        CASE time_grain
            WHEN 'week' THEN date_trunc('week', signup_date)
            WHEN 'month' THEN date_trunc('month', signup_date)
        END::DATE
            AS period_start,
        all_channels,
        if(all_channels, NULL, channel) AS channel,
        all_states,
        if(all_states, NULL, state) AS state,
        count(*) AS signups,
        count(*) FILTER (insurance_accepted) AS insurance_accepting,
        count(*) FILTER (active_6m) AS retained_6m,
        count(*) FILTER (active_6m AND insurance_accepted) AS retained_and_insurance
    FROM
        signups,
        (SELECT unnest(['week', 'month', 'all']) AS time_grain),
        (SELECT unnest([TRUE, FALSE]) AS all_channels),
        (SELECT unnest([TRUE, FALSE]) AS all_states)
    GROUP BY ALL
)
