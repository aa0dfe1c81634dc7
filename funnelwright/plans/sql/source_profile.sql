WITH cells AS (
    SELECT 'therapist_signups' AS source_table, column_name, cell
    FROM therapist_signups UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (loaded_at)))
    UNION ALL
    SELECT 'directory_sessions', column_name, cell
    FROM directory_sessions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (loaded_at)))
    UNION ALL
    SELECT 'contact_requests', column_name, cell
    FROM contact_requests UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (loaded_at)))
    UNION ALL
    SELECT 'marketing_spend', column_name, cell
    FROM marketing_spend UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (loaded_at)))
),
declared (source_table, column_name) AS (
    SELECT
        'therapist_signups',
        unnest(['therapist_id', 'signup_date', 'referral_source', 'state', 'insurance_accepted', 'active_6m'])
    UNION ALL
    SELECT 'directory_sessions', unnest(['session_id', 'therapist_id', 'session_date', 'channel', 'page_views'])
    UNION ALL
    SELECT 'contact_requests', unnest(['request_id', 'therapist_id', 'session_id', 'request_date', 'converted'])
    UNION ALL
    SELECT 'marketing_spend', unnest(['spend_id', 'channel', 'spend_date', 'spend_usd', 'campaign'])
)
SELECT
    source_table,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empty_count,
    count(cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM declared
LEFT JOIN (
    SELECT source_table, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
) USING (source_table, column_name)
GROUP BY ALL
