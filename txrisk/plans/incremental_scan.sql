SELECT * FROM transactions WHERE date > DATE '2025-05-09'
