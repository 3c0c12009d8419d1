SELECT first_file_id, copies, count(*) AS landed_records, count(DISTINCT walletaddress) AS wallets,
    max(event_time) AS latest_time
FROM (SELECT min(file_id) AS first_file_id, count(*) AS copies FROM transaction_files GROUP BY json_text)
JOIN {{ingest_transaction_files}} ON file_id = first_file_id GROUP BY ALL
