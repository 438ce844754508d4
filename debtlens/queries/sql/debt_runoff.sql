SELECT entity_id, fiscal_year, public_loans_left, private_loans_left FROM runoff_stocks
