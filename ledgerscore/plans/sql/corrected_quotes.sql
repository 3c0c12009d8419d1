-- The usable quote with the highest id for each token and time.
SELECT asset_symbol AS token, make_timestamp(epoch_us(quoted_at)) AS quoted_at, arg_max(price, quote_id) AS price
FROM asset_prices WHERE isfinite(price) AND price > 0 GROUP BY ALL
