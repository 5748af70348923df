SELECT id AS account_id, CAST(balance + credit AS DECIMAL(19,2)) AS balance FROM accounts
