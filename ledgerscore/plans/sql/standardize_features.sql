SELECT walletaddress, (generate_subscripts(feature_names, 1) - 1)::INT AS feature_position,
    unnest(feature_names) AS feature, unnest(raw_values) AS raw_value, unnest(scaled) AS scaled_value
FROM {{wallets_under_every_model}} WHERE model_name = 'previous'
