SELECT *, null_session_ids + null_therapist_ids + orphan_rows + repeated_id_rows = 0 AS passed
FROM (
    SELECT
        loaded_at::DATE AS load_date,
        count(*) AS row_count,
        count(*) - count(session_id) AS null_session_ids,
        count(*) - count(therapist_id) AS null_therapist_ids,
        count(therapist_id) FILTER (therapist_id NOT IN (SELECT therapist_id FROM therapists)) AS orphan_rows,
        count(session_id) FILTER (arrival_no > 1) AS repeated_id_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at) AS arrival_no FROM directory_sessions
    )
    GROUP BY load_date
)
