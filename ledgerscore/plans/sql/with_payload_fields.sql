-- The rows of `payloads` with the amount and token of their JSON text `payload`.
WITH texts AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document, document ->> '$.amount' AS number_text
    FROM payloads
)
SELECT *,
    coalesce(number, 0) AS amount,
    CASE WHEN json_exists(document, '$.assetSymbol') THEN document ->> '$.assetSymbol' ELSE 'UNKNOWN' END AS token
FROM {{with_number}}
