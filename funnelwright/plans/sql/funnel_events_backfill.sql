WITH visits AS (
    SELECT *, coalesce(session_date BETWEEN '2025-10-01' AND '2025-12-31', FALSE) AS was_backfilled FROM sessions
),
events AS (
    SELECT session_date, request_id, converted, was_backfilled
    FROM visits
    LEFT JOIN contacts USING (session_id)
    WHERE was_backfilled
    UNION ALL
    SELECT session_date, request_id, converted, was_backfilled
    FROM visits
    LEFT JOIN (FROM contacts WHERE loaded_at < '2025-10-15') USING (session_id)
    WHERE NOT was_backfilled AND visits.loaded_at < '2025-10-15'
)
SELECT
    date_trunc('month', session_date)::DATE AS session_month,
    count(*) AS event_rows,
    count(request_id) AS contact_rows,
    count(*) FILTER (converted) AS booked_rows,
    was_backfilled
FROM events
GROUP BY ALL
