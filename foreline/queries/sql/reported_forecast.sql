-- The current predictions of enabled models, labelled like their actuals.
-- uses: forecast_latest, input_ends
SELECT
    f.* REPLACE (
        e.model_name AS model_name, lower(series) AS series, yhat::DOUBLE AS yhat,
        yhat_lower::DOUBLE AS yhat_lower, yhat_upper::DOUBLE AS yhat_upper
    ),
    input_end
FROM forecast_latest f JOIN input_ends e ON lower(e.model_name) = lower(f.model_name)
