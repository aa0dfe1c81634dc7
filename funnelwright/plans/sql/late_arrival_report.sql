WITH months AS (
    SELECT
        source_table,
        date_trunc('month', loaded_at)::DATE AS load_month,
        count(*) AS row_count,
        count(*) - count(own_date) AS undated_rows,
        count(*) FILTER (loaded_at::DATE - own_date > 14) AS late_rows,
        list_sort(list((loaded_at::DATE - own_date)::INTEGER) FILTER (own_date IS NOT NULL)) AS delays,
        max(loaded_at) AS last_loaded_at
    FROM (
        SELECT 'therapist_signups' AS source_table, signup_date AS own_date, loaded_at FROM signups
        UNION ALL
        SELECT 'directory_sessions', session_date, loaded_at FROM sessions
        UNION ALL
        SELECT 'contact_requests', request_date, loaded_at FROM contacts
        UNION ALL
        SELECT 'marketing_spend', spend_date, loaded_at FROM spend
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE (delays, last_loaded_at),
    delays[(50 * len(delays) + 99) // 100] AS median_delay_days,
    delays[(99 * len(delays) + 99) // 100] AS p99_delay_days,
    delays[-1] AS max_delay_days,
    last_loaded_at
FROM months
