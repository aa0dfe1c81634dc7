WITH costs AS (
    SELECT
        report_quarter,
        channel,
        count(*) AS signups,
        round(any_value(usd) / count(*)) AS cac_raw,
        round(any_value(usd) / nullif(count(*) FILTER (active_6m AND insurance_accepted), 0)) AS cac_mission_adjusted
    FROM (
        SELECT *, date_trunc('quarter', signup_date)::DATE AS report_quarter FROM signups WHERE signup_date IS NOT NULL
    )
    JOIN accepted USING (channel)
    LEFT JOIN (
        SELECT channel, date_trunc('quarter', spend_date)::DATE AS report_quarter, sum(spend_usd)::DOUBLE AS usd
        FROM spend
        GROUP BY ALL
    ) USING (channel, report_quarter)
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (PARTITION BY report_quarter ORDER BY signups DESC)::INTEGER AS volume_rank,
    if(cac_raw IS NULL, NULL, rank() OVER (PARTITION BY report_quarter ORDER BY cac_raw))::INTEGER AS raw_rank,
    if(
        cac_mission_adjusted IS NULL, NULL, rank() OVER (PARTITION BY report_quarter ORDER BY cac_mission_adjusted)
    )::INTEGER
        AS mission_rank,
    raw_rank - mission_rank AS places_gained
FROM costs
