WITH unified AS {{unify_protocol_logs}},
logs AS (
    SELECT 'all' AS log_id, *, max(event_time) OVER () AS as_of FROM unified
    UNION ALL SELECT 'main', *, max(event_time) OVER () FROM unified WHERE protocol = 'main'
), scores AS {{scores_by_log}}
SELECT walletaddress, protocols, total_transactions, cluster_id, credit_score, main_only_score
FROM scores
JOIN (SELECT walletaddress, count(DISTINCT protocol) AS protocols FROM unified GROUP BY ALL) USING (walletaddress)
LEFT JOIN (SELECT walletaddress, credit_score AS main_only_score FROM scores WHERE log_id = 'main')
    USING (walletaddress)
WHERE log_id = 'all'
