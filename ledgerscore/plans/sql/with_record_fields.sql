-- The rows of `payloads` with the event that their JSON values `wallet`, `millis`, `action` and `payload` state.
SELECT *,
    CASE WHEN json_type(wallet) = 'VARCHAR' THEN wallet ->> '$' END AS walletaddress,
    CASE WHEN json_type(millis) = 'UBIGINT' AND try_cast(millis AS BIGINT) < epoch_ms(TIMESTAMP '2100-01-01')
        THEN epoch_ms(millis::BIGINT) END AS event_time,
    CASE WHEN json_type(action) = 'VARCHAR' THEN action ->> '$' END AS action_name
FROM {{with_payload_fields}}
