WITH history AS {{monthly_score_history}},
months AS (
    SELECT snapshot_month AS this_month, lag(snapshot_month) OVER (ORDER BY snapshot_month) AS last_month
    FROM history GROUP BY snapshot_month QUALIFY last_month IS NOT NULL
), counts AS (
    SELECT this_month, credit_score, count(*) FILTER (snapshot_month = this_month) AS later,
        count(*) FILTER (snapshot_month = last_month) AS earlier
    FROM months JOIN history ON snapshot_month IN (this_month, last_month) GROUP BY ALL
), shares AS (
    SELECT *, (later + 0.5e0) / sum(later + 0.5e0) OVER (PARTITION BY this_month) AS p,
        (earlier + 0.5e0) / sum(earlier + 0.5e0) OVER (PARTITION BY this_month) AS q
    FROM counts
)
SELECT this_month AS snapshot_month, sum(later)::BIGINT AS wallets, sum(earlier)::BIGINT AS previous_wallets,
    sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY this_month
