WITH gapped AS (
    SELECT *, (epoch_ms(event_time) - lag(epoch_ms(event_time)) OVER in_time_order) / 3600000 AS gap
    FROM {{clean_transactions}} WHERE walletaddress IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time_order AS (PARTITION BY walletaddress ORDER BY event_time)
)
SELECT walletaddress, min(event_time) AS first_time, max(event_time) AS last_time, count(gap) AS gap_count,
    count(*) FILTER (gap = 0) AS zero_gaps, coalesce(avg(gap), 0) AS mean_gap_hours,
    coalesce(median(gap), 0) AS median_gap_hours, coalesce(max(gap), 0) AS max_gap_hours
FROM gapped GROUP BY walletaddress
