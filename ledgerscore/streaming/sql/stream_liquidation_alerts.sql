WITH events AS (SELECT DISTINCT tx_id, walletaddress, event_time, action_name FROM {{clean_transactions}})
SELECT alert.tx_id, walletaddress, alert.event_time,
    count(*) FILTER (past.action_name = 'borrow') AS borrows_before,
    count(*) FILTER (past.action_name = 'repay') AS repays_before,
    max(past.event_time) FILTER (past.action_name = 'borrow') AS last_borrow_time
FROM events AS alert JOIN events AS past USING (walletaddress)
WHERE alert.action_name = 'liquidationcall'
    AND past.event_time BETWEEN alert.event_time - INTERVAL 168 HOUR AND alert.event_time
GROUP BY ALL
