WITH requests AS (
    SELECT
        date_trunc('week', request_date)::DATE AS request_week,
        session_id,
        (SELECT count(*) FROM sessions WHERE sessions.session_id = contacts.session_id) AS pairs,
        (
            SELECT count(*)
            FROM sessions
            JOIN (SELECT DISTINCT channel, date_trunc('week', session_date) AS monday FROM sessions) USING (channel)
            WHERE sessions.session_id = contacts.session_id AND monday = date_trunc('week', request_date)
        ) AS pairs_in_mart
    FROM contacts
)
SELECT
    request_week,
    count(*) AS contact_rows,
    count(*) FILTER (session_id IS NULL) AS no_session_id,
    count(session_id) FILTER (pairs = 0) AS unknown_session,
    count(*) FILTER (pairs > 0) AS matched_rows,
    sum(pairs)::BIGINT AS joined_pairs,
    sum(pairs_in_mart)::BIGINT AS in_mart_pairs,
    sum(pairs - pairs_in_mart)::BIGINT AS dropped_pairs
FROM requests
GROUP BY request_week
