WITH checked AS (
    SELECT *, CASE WHEN asset_symbol IS NULL THEN 'unlisted'
        WHEN decimals IS NULL OR NOT coalesce(isfinite(reference_rate) AND reference_rate > 0, false) THEN 'no_rate'
        WHEN isinf(amount) THEN 'bad_amount' ELSE 'ok' END AS status
    FROM {{clean_transactions}} LEFT JOIN assets ON token = asset_symbol
)
SELECT tx_id, walletaddress, event_time, action_name, token, amount,
    CASE WHEN status = 'ok' THEN amount / pow(10, decimals) * reference_rate END AS normalized_amount, status
FROM checked
