SELECT
    date_trunc('month', signup_date)::DATE AS cohort_month,
    channel,
    date_diff('month', date_trunc('month', signup_date), report_month)::INTEGER AS age_months,
    count(*) AS cohort_size,
    count(visited) AS visited_therapists,
    count(booked) AS booked_therapists,
    count(visited) / count(*) AS visited_rate
FROM therapists
JOIN report_months ON last_day(report_month) >= signup_date
LEFT JOIN (
    SELECT DISTINCT therapist_id, date_trunc('month', session_date)::DATE AS report_month, TRUE AS visited FROM sessions
) USING (therapist_id, report_month)
LEFT JOIN (
    SELECT DISTINCT therapist_id, date_trunc('month', request_date)::DATE AS report_month, TRUE AS booked
    FROM contacts
    WHERE converted
) USING (therapist_id, report_month)
WHERE year(signup_date) IN (2024, 2025)
GROUP BY ALL
