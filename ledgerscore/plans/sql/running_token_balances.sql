WITH days AS (
    SELECT walletaddress, token, event_date, count(*) AS movements,
        sum(if(isinf(amount), 0, amount) * ((action_name = 'deposit')::INT - (action_name = 'redeemunderlying')::INT))
            AS supply,
        sum(if(isinf(amount), 0, amount) * ((action_name = 'borrow')::INT - (action_name = 'repay')::INT)) AS debt
    FROM {{clean_transactions}}
    WHERE walletaddress IS NOT NULL AND event_time IS NOT NULL AND token IS NOT NULL
        AND action_name IN ('deposit', 'redeemunderlying', 'borrow', 'repay')
    GROUP BY ALL
), balances AS (
    SELECT * EXCLUDE (supply, debt), sum(supply) OVER so_far AS net_supply, sum(debt) OVER so_far AS net_debt
    FROM days WINDOW so_far AS (PARTITION BY walletaddress, token ORDER BY event_date)
)
SELECT *, max(net_debt) OVER (PARTITION BY walletaddress, token ORDER BY event_date) AS peak_debt FROM balances
