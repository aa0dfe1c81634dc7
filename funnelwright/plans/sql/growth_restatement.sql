WITH counts AS (
    SELECT
        date_trunc('month', signup_date)::DATE AS cohort_month,
        channel,
        count(*) FILTER (NOT is_after) AS size_before,
        count(*) FILTER (is_after) AS size_after,
        count(*) FILTER (NOT is_after AND insurance_accepted) AS insured_before,
        count(*) FILTER (is_after AND insurance_accepted) AS insured_after,
        count(*) FILTER (NOT is_after AND active_6m) AS retained_before,
        count(*) FILTER (is_after AND active_6m) AS retained_after
    FROM (
        SELECT *, FALSE AS is_after FROM therapists UNION ALL BY NAME SELECT *, TRUE AS is_after FROM changed_therapists
    )
    GROUP BY ALL
)
SELECT
    cohort_month,
    channel,
    CASE 0 WHEN size_before THEN 'added' WHEN size_after THEN 'removed' ELSE 'changed' END AS change_kind,
    * EXCLUDE (cohort_month, channel)
FROM counts
WHERE (size_before, insured_before, retained_before) <> (size_after, insured_after, retained_after)
