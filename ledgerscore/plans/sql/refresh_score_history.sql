WITH events AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', ingested_at))::INT AS run FROM {{clean_transactions}}
), logs AS (
    SELECT *, max(event_time) OVER (PARTITION BY log_id) AS as_of
    FROM (SELECT DISTINCT run AS log_id FROM events) JOIN events ON run <= log_id
), changes AS (
    SELECT walletaddress, log_id AS from_run, credit_score,
        lag(credit_score) OVER (PARTITION BY walletaddress ORDER BY log_id) AS previous_score
    FROM {{scores_by_log}} QUALIFY credit_score IS DISTINCT FROM previous_score
)
SELECT walletaddress, from_run, lead(from_run) OVER (PARTITION BY walletaddress ORDER BY from_run) AS until_run,
    credit_score, previous_score
FROM changes
