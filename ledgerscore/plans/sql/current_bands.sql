-- The score bands of the current model.
SELECT unnest(score_bands, recursive := true) FROM model_bundles WHERE model_name = 'current'
