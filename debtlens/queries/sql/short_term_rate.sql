-- The interest on short-term external loans, as a fraction.
SELECT 0.1::DOUBLE AS loan_rate
