WITH members AS (
    SELECT therapist_id, channel, date_trunc('month', signup_date)::DATE AS cohort_month
    FROM therapists
    WHERE channel IS NOT NULL AND year(signup_date) IN (2024, 2025)
)
SELECT
    channel,
    cohort_month,
    date_diff('month', cohort_month, report_month)::INTEGER AS age_months,
    cohort_size,
    cohort_spend_usd,
    cumulative_bookings,
    cohort_spend_usd::DOUBLE / nullif(cumulative_bookings, 0) AS spend_per_booking
FROM
    (SELECT channel, cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL) AS cohort
    JOIN report_months ON report_month >= cohort_month,
    LATERAL (
        SELECT sum(spend_usd) AS cohort_spend_usd
        FROM spend
        WHERE spend.channel = cohort.channel AND date_trunc('month', spend_date) = cohort.cohort_month
    ),
    LATERAL (
        SELECT count(*) AS cumulative_bookings
        FROM contacts
        JOIN members USING (therapist_id)
        WHERE converted
            AND members.channel = cohort.channel
            AND members.cohort_month = cohort.cohort_month
            AND request_date BETWEEN cohort.cohort_month AND last_day(report_month)
    )
