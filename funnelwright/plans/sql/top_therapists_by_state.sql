WITH booked AS (
    SELECT
        state,
        date_trunc('quarter', request_date)::DATE AS report_quarter,
        therapist_id,
        channel,
        count(*) AS bookings
    FROM contacts
    JOIN therapists USING (therapist_id)
    WHERE converted AND request_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    state,
    report_quarter,
    row_number() OVER (PARTITION BY state, report_quarter ORDER BY bookings DESC, therapist_id)::INTEGER AS place,
    therapist_id,
    channel,
    bookings,
    bookings / sum(bookings) OVER (PARTITION BY state, report_quarter) AS booking_share
FROM booked
QUALIFY place <= 10
