WITH d AS (SELECT range::INTEGER AS day FROM range(0, (SELECT max(TX_TIME_DAYS) FROM new_transactions))),
term AS (SELECT DISTINCT TERMINAL_ID AS id FROM terminal_profiles),
cust AS (SELECT DISTINCT CUSTOMER_ID AS id FROM customer_profiles),
rt AS (SELECT 'terminal' AS kind, day, id,
              row_number() OVER (PARTITION BY day ORDER BY (((('0x' || substr(md5(concat_ws(':', 'terminal', '42', day, id)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0), id) AS rank FROM d, term),
rc AS (SELECT 'customer' AS kind, day, id,
              row_number() OVER (PARTITION BY day ORDER BY (((('0x' || substr(md5(concat_ws(':', 'customer', '42', day, id)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0), id) AS rank FROM d, cust)
SELECT kind, day, rank::INTEGER AS rank, id AS entity_id FROM rt WHERE rank <= 2
UNION ALL
SELECT kind, day, rank::INTEGER AS rank, id AS entity_id FROM rc WHERE rank <= 3
