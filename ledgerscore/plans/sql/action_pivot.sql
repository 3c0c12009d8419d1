WITH cells AS (
    SELECT walletaddress, action_name, count(*) AS cell_rows, sum(amount) AS total FROM {{clean_transactions}}
    WHERE walletaddress IS NOT NULL AND action_name IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT walletaddress, unnest((SELECT list(DISTINCT action_name) FROM cells)) AS action_name
    FROM (SELECT DISTINCT walletaddress FROM cells)
)
SELECT walletaddress, action_name, coalesce(cell_rows, 0) AS tx_count,
    CASE WHEN isfinite(total) THEN total ELSE 0 END AS total_amount
FROM grid LEFT JOIN cells USING (walletaddress, action_name)
