WITH RECURSIVE monthly AS (
    SELECT
        channel,
        report_month,
        CASE
            WHEN booked THEN 'booked'
            WHEN contacted THEN 'contacted'
            WHEN visited THEN 'visited'
            ELSE 'idle'
        END AS stage,
        lead(stage) OVER (PARTITION BY therapist_id ORDER BY report_month) AS next_stage
    FROM therapists
    JOIN report_months ON last_day(report_month) >= signup_date
    LEFT JOIN (
        SELECT DISTINCT therapist_id, date_trunc('month', session_date)::DATE AS report_month, TRUE AS visited
        FROM sessions
    ) USING (therapist_id, report_month)
    LEFT JOIN (
        SELECT
            therapist_id,
            date_trunc('month', request_date)::DATE AS report_month,
            TRUE AS contacted,
            bool_or(converted) AS booked
        FROM contacts
        GROUP BY ALL
    ) USING (therapist_id, report_month)
    WHERE channel IS NOT NULL AND year(signup_date) IN (2024, 2025)
),
stages AS (SELECT DISTINCT channel, unnest(['booked', 'contacted', 'visited', 'idle']) AS stage FROM monthly),
shares AS (
    SELECT
        channel,
        stage,
        destination,
        coalesce(
            count(*) FILTER (next_stage = destination) / nullif(count(next_stage), 0), (stage = destination)::DOUBLE
        ) AS share
    FROM (SELECT *, unnest(['booked', 'contacted', 'visited', 'idle']) AS destination FROM stages)
    LEFT JOIN monthly USING (channel, stage)
    GROUP BY channel, stage, destination
),
projection AS (
    SELECT
        channel,
        0 AS months_ahead,
        stage,
        count(*) FILTER (report_month = '2025-12-01')::DOUBLE AS expected_therapists
    FROM stages
    LEFT JOIN monthly USING (channel, stage)
    GROUP BY channel, stage
    UNION ALL
    SELECT channel, months_ahead + 1, destination, sum(expected_therapists * share)
    FROM projection
    JOIN shares USING (channel, stage)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM projection WHERE months_ahead > 0
