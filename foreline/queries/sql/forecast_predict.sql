-- The predictions for the registry's models.
-- uses: fitted_lines
SELECT * EXCLUDE (time_grain) FROM fitted_lines WHERE model_name IS NOT NULL
