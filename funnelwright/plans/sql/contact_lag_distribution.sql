SELECT
    channel,
    (request_date - session_date)::INTEGER AS lag_days,
    count(*) AS contacts,
    count(*) FILTER (converted) AS bookings,
    count(*) FILTER (date_trunc('week', request_date) <> date_trunc('week', session_date)) AS other_week_contacts,
    sum(count(*)) OVER (PARTITION BY channel ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY channel) AS cumulative_share
FROM contacts
JOIN sessions USING (session_id)
WHERE request_date IS NOT NULL AND session_date IS NOT NULL
GROUP BY channel, lag_days
