WITH events AS (
    SELECT *, ingested_at > event_time + INTERVAL 24 HOUR AS is_late,
        CASE WHEN isfinite(amount) AND isfinite(reference_rate) AND reference_rate > 0
            THEN amount / pow(10, decimals) * reference_rate END AS worth
    FROM {{clean_transactions}} LEFT JOIN assets ON token = asset_symbol
    WHERE event_time IS NOT NULL AND action_name IS NOT NULL
)
SELECT date_trunc('hour', event_time) AS hour_start, action_name, count(*) FILTER (NOT is_late) AS tx_count,
    coalesce(sum(worth) FILTER (NOT is_late), 0) AS total_value, count(*) FILTER (is_late) AS late_rows
FROM events GROUP BY ALL
