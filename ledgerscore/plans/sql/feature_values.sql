-- One row per wallet and feature.
UNPIVOT (SELECT walletaddress, COLUMNS(* EXCLUDE (walletaddress))::DOUBLE FROM {{wallet_features}})
ON COLUMNS(* EXCLUDE (walletaddress)) INTO NAME feature VALUE feature_value
