WITH c AS (SELECT DISTINCT * FROM customer_profiles),
t AS (SELECT DISTINCT * FROM terminal_profiles WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL),
p AS (SELECT CUSTOMER_ID, TERMINAL_ID FROM c, t
      WHERE sqrt((x_customer_id - x_terminal_id) ^ 2 + (y_customer_id - y_terminal_id) ^ 2) < 3),
l AS (SELECT CUSTOMER_ID, list_sort(list(DISTINCT TERMINAL_ID)) AS lst FROM p GROUP BY 1)
SELECT DISTINCT c.CUSTOMER_ID, coalesce(l.lst, []::BIGINT[]) AS available_terminals,
       coalesce(len(l.lst), 0)::INTEGER AS nb_terminals
FROM c LEFT JOIN l USING (CUSTOMER_ID)
