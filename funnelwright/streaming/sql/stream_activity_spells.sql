WITH days AS (
    SELECT
        therapist_id,
        session_date,
        count(*) AS visits,
        session_date - lag(session_date) OVER (PARTITION BY therapist_id ORDER BY session_date) AS gap
    FROM sessions
    WHERE therapist_id IS NOT NULL AND session_date IS NOT NULL
    GROUP BY therapist_id, session_date
)
SELECT
    therapist_id,
    spell_start,
    max(session_date) AS spell_end,
    sum(visits)::BIGINT AS sessions,
    DATE '2025-12-31' - max(session_date) > 30 AS went_dormant
FROM (
    SELECT
        *,
        max(if(gap <= 30, NULL, session_date)) OVER (PARTITION BY therapist_id ORDER BY session_date) AS spell_start
    FROM days
)
GROUP BY therapist_id, spell_start
