SELECT max(date) AS mark FROM transactions
