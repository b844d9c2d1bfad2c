SELECT DISTINCT * FROM transactions
WHERE date > (SELECT max(date) FROM transactions) - INTERVAL 3 DAY
