WITH quarters AS (
    SELECT
        channel,
        report_quarter,
        usd / count(*) AS price,
        count(*) / count(*) FILTER (insurance_accepted) AS signups_per_insured,
        count(*) FILTER (insurance_accepted) / count(*) FILTER (insurance_accepted AND active_6m) AS insured_per_kept,
        usd / count(*) FILTER (insurance_accepted AND active_6m) AS cost
    FROM (SELECT *, date_trunc('quarter', signup_date)::DATE AS report_quarter FROM signups)
    JOIN accepted USING (channel)
    JOIN (
        SELECT channel, date_trunc('quarter', spend_date)::DATE AS report_quarter, sum(spend_usd)::DOUBLE AS usd
        FROM spend
        GROUP BY ALL
    ) USING (channel, report_quarter)
    WHERE usd > 0
    GROUP BY channel, report_quarter, usd
    HAVING bool_or(insurance_accepted AND active_6m)
)
SELECT
    channel,
    this.report_quarter,
    previous.cost AS previous_mission_cac,
    this.cost AS mission_cac,
    weight * ln(this.price / previous.price) AS price_effect,
    weight * ln(this.signups_per_insured / previous.signups_per_insured) AS insurance_effect,
    weight * ln(this.insured_per_kept / previous.insured_per_kept) AS retention_effect
FROM
    quarters AS this JOIN quarters AS previous USING (channel),
    LATERAL (
        SELECT if(this.cost = previous.cost, this.cost, (this.cost - previous.cost) / ln(this.cost / previous.cost))
    ) AS mean_cost (weight)
WHERE previous.report_quarter + INTERVAL 3 MONTH = this.report_quarter
