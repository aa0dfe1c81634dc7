WITH waits AS (
    SELECT channel, booked_on, (coalesce(booked_on, DATE '2025-12-31') - signup_date)::INTEGER AS duration_days
    FROM therapists, LATERAL (
        SELECT min(request_date) AS booked_on
        FROM contacts
        WHERE contacts.therapist_id = therapists.therapist_id
            AND converted
            AND request_date BETWEEN signup_date AND DATE '2025-12-31'
    )
    WHERE year(signup_date) IN (2024, 2025)
),
steps AS (
    SELECT
        channel,
        duration_days,
        sum(count(*)) OVER (PARTITION BY channel ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count(booked_on) AS booked,
        count(*) FILTER (booked_on IS NULL) AS censored
    FROM waits
    GROUP BY channel, duration_days
)
SELECT *, product(1 - booked / at_risk) OVER (PARTITION BY channel ORDER BY duration_days) AS still_waiting_share
FROM steps
