SELECT (row_number() OVER (ORDER BY TX_DATETIME, TRANSACTION_ID))::INTEGER AS rank, *
FROM transactions ORDER BY TX_DATETIME, TRANSACTION_ID LIMIT 10
