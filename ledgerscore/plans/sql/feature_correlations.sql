WITH long_form AS {{feature_values}}
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.feature_value) < max(a.feature_value) AND min(b.feature_value) < max(b.feature_value)
        THEN corr(a.feature_value, b.feature_value) END AS correlation,
    count(*) AS wallets
FROM long_form AS a JOIN long_form AS b USING (walletaddress) WHERE a.feature < b.feature GROUP BY ALL
