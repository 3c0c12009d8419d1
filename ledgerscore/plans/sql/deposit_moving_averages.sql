WITH days AS {{wallet_days}}
SELECT walletaddress, today.event_date, today.deposit_value,
    sum(past.deposit_value) FILTER (today.event_date - past.event_date < 7) / 7 AS moving_avg_7d,
    sum(past.deposit_value) / 30 AS moving_avg_30d
FROM days AS today JOIN days AS past USING (walletaddress)
WHERE today.event_date - past.event_date BETWEEN 0 AND 29
GROUP BY walletaddress, today.event_date, today.deposit_value
