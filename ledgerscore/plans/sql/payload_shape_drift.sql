WITH objects AS (
    SELECT date_trunc('month', ingested_at)::DATE AS arrival_month, document,
        count(*) OVER (PARTITION BY arrival_month) AS month_objects
    FROM {{log_events}} WHERE json_type(document) = 'OBJECT'
), members AS (
    SELECT arrival_month, month_objects, unnest(json_keys(document)) AS payload_key,
        unnest(json_type(document, '$.*')) AS kind
    FROM objects
), counts AS (
    SELECT arrival_month, payload_key,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type,
        count(*) AS payloads, count(*) / max(month_objects) AS month_share
    FROM members GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY payload_key, value_type ORDER BY arrival_month) = 1 AS is_new FROM counts
