WITH activity AS (
    SELECT DISTINCT walletaddress, date_trunc('month', event_time)::DATE AS active_month FROM {{clean_transactions}}
), snapshots AS (
    SELECT walletaddress, snapshot_month AS activity_month, min(snapshot_month) OVER wallet AS cohort_month,
        arg_min(credit_score, snapshot_month) OVER wallet AS first_score
    FROM {{monthly_score_history}} WINDOW wallet AS (PARTITION BY walletaddress)
)
SELECT cohort_month, first_score, activity_month, date_diff('month', cohort_month, activity_month)::INT AS months_since,
    count(DISTINCT walletaddress) AS cohort_wallets,
    count(DISTINCT walletaddress) FILTER (active_month = activity_month) AS active_wallets,
    count(DISTINCT walletaddress) FILTER (active_month >= activity_month) AS remaining_wallets,
    active_wallets / cohort_wallets AS retention
FROM snapshots JOIN activity USING (walletaddress) GROUP BY cohort_month, first_score, activity_month
