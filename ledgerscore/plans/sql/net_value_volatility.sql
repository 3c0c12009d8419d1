WITH days AS {{wallet_days}},
calendar AS (
    SELECT walletaddress, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM days GROUP BY walletaddress
), series AS (
    SELECT walletaddress, event_date, coalesce(net_change, 0) AS change,
        sum(change) OVER (PARTITION BY walletaddress ORDER BY event_date) AS net_value
    FROM calendar LEFT JOIN days USING (walletaddress, event_date)
), falls AS (
    SELECT *, greatest(max(net_value) OVER (PARTITION BY walletaddress ORDER BY event_date), 0) - net_value AS fall
    FROM series
)
SELECT walletaddress, count(*) AS series_days, avg(change) AS mean_daily_change,
    coalesce(stddev_samp(change), 0) AS volatility, max(fall) AS max_drawdown
FROM falls GROUP BY walletaddress
