SELECT
    channel,
    report_week,
    usd_13w AS spend_13w_usd,
    signups_13w,
    kept_13w AS retained_and_insurance_13w,
    usd_13w::DOUBLE / nullif(signups_13w, 0) AS cac_13w,
    usd_13w::DOUBLE / nullif(kept_13w, 0) AS mission_cac_13w,
    usd_to_date::DOUBLE / nullif(signups_to_date, 0) AS cac_to_date,
    usd_to_date::DOUBLE / nullif(kept_to_date, 0) AS mission_cac_to_date
FROM
    accepted,
    report_weeks,
    LATERAL (
        SELECT
            coalesce(sum(spend_usd), 0) AS usd_to_date,
            coalesce(sum(spend_usd) FILTER (spend_date >= report_week - 84), 0) AS usd_13w
        FROM spend
        WHERE spend.channel = accepted.channel AND spend_date BETWEEN DATE '2024-01-01' AND report_week + 6
    ),
    LATERAL (
        SELECT
            count(*) AS signups_to_date,
            count(*) FILTER (active_6m AND insurance_accepted) AS kept_to_date,
            count(*) FILTER (signup_date >= report_week - 84) AS signups_13w,
            count(*) FILTER (signup_date >= report_week - 84 AND active_6m AND insurance_accepted) AS kept_13w
        FROM signups
        WHERE signups.channel = accepted.channel AND signup_date BETWEEN DATE '2024-01-01' AND report_week + 6
    )
