SELECT * EXCLUDE (residual_stock) FROM residual_bills
