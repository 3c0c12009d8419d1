WITH bursts AS (
    SELECT walletaddress, event_time, count(*) OVER next_hour AS burst
    FROM {{clean_transactions}} WHERE action_name = 'redeemunderlying' AND event_time IS NOT NULL
    WINDOW next_hour AS (
        PARTITION BY walletaddress ORDER BY epoch_ms(event_time) RANGE BETWEEN CURRENT ROW AND 3599999 FOLLOWING)
)
SELECT walletaddress, max(burst) AS peak_redeems, first(event_time ORDER BY burst DESC, event_time) AS peak_start,
    count(*) AS timed_redeems, credit_score
FROM bursts JOIN {{score_wallets}} USING (walletaddress)
GROUP BY walletaddress, credit_score HAVING peak_redeems >= 10
