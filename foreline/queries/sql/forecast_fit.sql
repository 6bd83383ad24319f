-- The parameters of each clinic's fit.
-- uses: clinic_fits
SELECT
    clinic, slot::INT AS slot, slots, intercept, slope, observations,
    (DATE '2020-01-01' + to_months(last_t))::DATE AS last_month, residual_variance
FROM clinic_fits
WHERE origin IS NULL
