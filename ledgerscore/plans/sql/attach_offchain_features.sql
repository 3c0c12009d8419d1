WITH texts AS (
    SELECT *, account_age_days AS number_text FROM offchain_signals
    QUALIFY row_number() OVER (PARTITION BY walletaddress ORDER BY observed_at DESC NULLS LAST, signal_id DESC) = 1
)
SELECT features.*, signal_id IS NOT NULL AS has_signal,
    CASE WHEN isfinite(number) THEN number ELSE 0 END AS account_age_days,
    CASE WHEN isfinite(reputation) THEN reputation ELSE 0 END AS reputation
FROM {{wallet_features}} AS features LEFT JOIN {{with_number}} USING (walletaddress)
