SELECT
    state,
    insurance_accepted,
    date_trunc('month', session_date)::DATE AS session_month,
    count(*) AS sessions,
    count(DISTINCT therapist_id) AS therapists,
    coalesce(sum(requests), 0)::BIGINT AS contacts,
    coalesce(sum(booked), 0)::BIGINT AS bookings,
    coalesce(sum(requests), 0) / count(*) AS session_to_contact_rate,
    coalesce(sum(booked), 0) / count(*) AS full_funnel_rate
FROM sessions
LEFT JOIN therapists USING (therapist_id)
LEFT JOIN (
    SELECT session_id, count(*) AS requests, count(*) FILTER (converted) AS booked FROM contacts GROUP BY ALL
) USING (session_id)
GROUP BY state, insurance_accepted, session_month
