SELECT
    date_trunc('month', signup_date)::DATE AS cohort_month,
    channel,
    count(*) AS cohort_size,
    count(*) FILTER (insurance_accepted) AS insurance_accepting,
    count(*) FILTER (active_6m) AS retained_6m,
    round(insurance_accepting / cohort_size, 4) AS insurance_acceptance_rate,
    round(retained_6m / cohort_size, 4) AS retention_rate_6m,
    round(count(*) FILTER (active_6m AND insurance_accepted) / nullif(retained_6m, 0), 4) AS retained_insurance_rate
FROM signups
GROUP BY cohort_month, channel
