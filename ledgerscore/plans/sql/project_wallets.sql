SELECT walletaddress, (generate_subscripts(point, 1) - 1)::INT AS component, unnest(point) AS coordinate
FROM {{scored_wallets}}
