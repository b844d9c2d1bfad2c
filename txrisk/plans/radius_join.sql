WITH c AS (SELECT DISTINCT * FROM customer_profiles WHERE x_customer_id IS NOT NULL AND y_customer_id IS NOT NULL),
t AS (SELECT DISTINCT * FROM terminal_profiles WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL),
p AS (SELECT CUSTOMER_ID, TERMINAL_ID,
             sqrt((x_customer_id - x_terminal_id) ^ 2 + (y_customer_id - y_terminal_id) ^ 2) AS distance
      FROM c, t)
SELECT * FROM p WHERE distance < 3
