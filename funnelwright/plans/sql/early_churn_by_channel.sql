WITH classified AS (
    SELECT
        *,
        NOT EXISTS (
            FROM sessions
            WHERE sessions.therapist_id = therapists.therapist_id
                AND session_date BETWEEN signup_date + 90 AND DATE '2025-12-31'
        ) AS churned
    FROM therapists
    WHERE signup_date <= DATE '2025-07-04'
)
SELECT
    channel,
    date_trunc('month', signup_date)::DATE AS cohort_month,
    count(*) AS therapists,
    count(*) FILTER (churned) AS churned_90d,
    count(*) FILTER (churned AND insurance_accepted IS NOT TRUE) AS churned_uninsured,
    count(*) FILTER (churned AND active_6m) AS churned_but_flagged_active,
    count(*) FILTER (churned) / count(*) AS churn_rate
FROM classified
GROUP BY ALL
