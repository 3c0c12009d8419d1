WITH logs AS (
    SELECT 0 AS log_id, * REPLACE (coalesce(normalized_amount, 0) AS amount), max(event_time) OVER () AS as_of
    FROM {{normalize_asset_amounts}}
)
SELECT * EXCLUDE (log_id) FROM {{features_by_log}}
JOIN (SELECT walletaddress, count(*) FILTER (status <> 'ok') AS unconverted_rows FROM logs GROUP BY ALL)
USING (walletaddress)
