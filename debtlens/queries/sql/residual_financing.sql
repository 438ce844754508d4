SELECT * EXCLUDE (bill_rate) FROM residual_bills
