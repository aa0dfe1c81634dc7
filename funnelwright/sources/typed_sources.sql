-- The raw tables under the strict typing rules, and the few lists that many definitions share.
WITH signups AS NOT MATERIALIZED (
    SELECT
        * REPLACE (
            if(signup_date SIMILAR TO '\d{4}-\d\d-\d\d' AND signup_date >= '0001', try_cast(signup_date AS DATE), NULL)
                AS signup_date,
            if(insurance_accepted IN ('true', 'false'), insurance_accepted = 'true', NULL) AS insurance_accepted,
            if(active_6m IN ('true', 'false'), active_6m = 'true', NULL) AS active_6m
        ),
        referral_source AS channel,
        raw
    FROM therapist_signups AS raw
),
sessions AS NOT MATERIALIZED (
    SELECT
        * REPLACE (
            if(
                session_date SIMILAR TO '\d{4}-\d\d-\d\d' AND session_date >= '0001',
                try_cast(session_date AS DATE),
                NULL
            ) AS session_date,
            if(page_views SIMILAR TO '-?\d+', try_cast(page_views AS INTEGER), NULL) AS page_views
        ),
        raw
    FROM directory_sessions AS raw
),
contacts AS NOT MATERIALIZED (
    SELECT
        * REPLACE (
            if(
                request_date SIMILAR TO '\d{4}-\d\d-\d\d' AND request_date >= '0001',
                try_cast(request_date AS DATE),
                NULL
            ) AS request_date,
            if(converted IN ('true', 'false'), converted = 'true', NULL) AS converted
        ),
        raw
    FROM contact_requests AS raw
),
spend AS NOT MATERIALIZED (
    SELECT
        * REPLACE (
            if(spend_date SIMILAR TO '\d{4}-\d\d-\d\d' AND spend_date >= '0001', try_cast(spend_date AS DATE), NULL)
                AS spend_date,
            if(
                spend_usd SIMILAR TO '-?\d+(\.\d+)?',
                try_cast(try_cast(spend_usd AS DECIMAL(38, 2)) AS DECIMAL(12, 2)),
                NULL
            ) AS spend_usd
        ),
        raw
    FROM marketing_spend AS raw
),
changes AS NOT MATERIALIZED (
    SELECT DISTINCT
        * REPLACE (
            if(signup_date SIMILAR TO '\d{4}-\d\d-\d\d' AND signup_date >= '0001', try_cast(signup_date AS DATE), NULL)
                AS signup_date,
            if(insurance_accepted IN ('true', 'false'), insurance_accepted = 'true', NULL) AS insurance_accepted,
            if(active_6m IN ('true', 'false'), active_6m = 'true', NULL) AS active_6m
        ),
        referral_source AS channel
    FROM signup_changes
),
therapists AS NOT MATERIALIZED (
    SELECT * EXCLUDE (raw)
    FROM signups
    WHERE therapist_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY therapist_id
        ORDER BY
            loaded_at DESC, raw.signup_date DESC, raw.referral_source DESC,
            raw.state DESC, raw.insurance_accepted DESC, raw.active_6m DESC
    )
),
current_sessions AS NOT MATERIALIZED (
    SELECT * EXCLUDE (raw), min(loaded_at) OVER (PARTITION BY session_id) AS first_loaded_at
    FROM sessions
    WHERE session_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY session_id
        ORDER BY loaded_at DESC, raw.therapist_id DESC, raw.session_date DESC, raw.channel DESC, raw.page_views DESC
    )
),
changed_therapists AS NOT MATERIALIZED (
    SELECT *
    FROM (FROM therapists UNION ALL BY NAME FROM changes)
    QUALIFY
        1 = row_number() OVER (PARTITION BY therapist_id ORDER BY changed_at DESC, change_id DESC)
        AND is_deleted IS NOT TRUE
),
accepted AS (SELECT unnest(['paid_search', 'organic', 'referral', 'partner', 'social']) AS channel),
report_days AS (SELECT range::DATE AS report_date FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY)),
report_weeks AS (SELECT report_date AS report_week FROM report_days WHERE isodow(report_date) = 1),
report_months AS (SELECT report_date AS report_month FROM report_days WHERE day(report_date) = 1)
