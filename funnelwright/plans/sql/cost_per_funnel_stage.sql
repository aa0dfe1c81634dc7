WITH traffic AS (
    SELECT channel, date_trunc('week', session_date)::DATE AS report_week, count(*) AS visits FROM sessions GROUP BY ALL
),
pairs AS (
    SELECT
        channel,
        date_trunc('week', request_date)::DATE AS report_week,
        count(*) AS requests,
        count(*) FILTER (converted) AS bookings
    FROM contacts
    JOIN sessions USING (session_id)
    GROUP BY ALL
),
spent AS (
    SELECT channel, date_trunc('week', spend_date)::DATE AS report_week, sum(spend_usd) AS total_spend_usd
    FROM spend
    GROUP BY ALL
)
SELECT
    channel,
    report_week,
    total_spend_usd,
    coalesce(visits, 0) AS total_sessions,
    coalesce(requests, 0) AS contact_requests,
    coalesce(bookings, 0) AS booked_sessions,
    total_spend_usd::DOUBLE / visits AS cost_per_session,
    total_spend_usd::DOUBLE / requests AS cost_per_contact,
    total_spend_usd::DOUBLE / nullif(bookings, 0) AS cost_per_booking
FROM (FROM traffic LEFT JOIN pairs USING (channel, report_week))
FULL JOIN spent USING (channel, report_week)
WHERE channel IS NOT NULL AND report_week IS NOT NULL
