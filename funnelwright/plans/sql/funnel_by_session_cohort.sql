WITH weeks AS (
    SELECT
        channel,
        date_trunc('week', session_date)::DATE AS session_week,
        count(*) AS sessions,
        count(*) FILTER (session_id IN (SELECT session_id FROM contacts)) AS contacted_sessions,
        count(*) FILTER (session_id IN (SELECT session_id FROM contacts WHERE converted)) AS converted_sessions
    FROM current_sessions
    GROUP BY channel, session_week
)
SELECT
    this.*,
    this.contacted_sessions / this.sessions AS contact_rate,
    this.converted_sessions / this.sessions AS booking_rate,
    previous.converted_sessions / previous.sessions AS previous_booking_rate
FROM weeks AS this
LEFT JOIN weeks AS previous
    ON previous.channel IS NOT DISTINCT FROM this.channel AND previous.session_week = this.session_week - 7
