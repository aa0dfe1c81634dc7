WITH months AS (
    SELECT
        channel,
        report_month,
        visited IS NOT NULL AS active,
        lag(visited) OVER history IS NOT NULL AS was_active,
        count(visited) OVER history AS active_so_far
    FROM (FROM therapists, report_months)
    LEFT JOIN (
        SELECT DISTINCT therapist_id, date_trunc('month', session_date)::DATE AS report_month, TRUE AS visited
        FROM sessions
    ) USING (therapist_id, report_month)
    WINDOW history AS (PARTITION BY therapist_id ORDER BY report_month)
)
SELECT
    channel,
    report_month,
    count(*) FILTER (active) AS active_therapists,
    count(*) FILTER (active AND active_so_far = 1) AS new_therapists,
    count(*) FILTER (active AND was_active) AS continuing_therapists,
    count(*) FILTER (active AND NOT was_active AND active_so_far > 1) AS returning_therapists,
    count(*) FILTER (NOT active) AS lapsed_therapists
FROM months
WHERE active OR was_active
GROUP BY ALL
