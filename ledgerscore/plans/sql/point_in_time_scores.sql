WITH logs AS (
    SELECT request_id AS log_id, events.*, make_timestamp(epoch_us(requested_at)) AS as_of
    FROM review_requests JOIN {{clean_transactions}} AS events USING (walletaddress) WHERE ingested_at <= as_of
)
SELECT request_id, requests.walletaddress, (SELECT count(*) FROM logs WHERE log_id = request_id) AS known_rows,
    active_days, last_transaction_recency_days, cluster_id, credit_score
FROM review_requests AS requests LEFT JOIN {{scores_by_log}} ON log_id = request_id
