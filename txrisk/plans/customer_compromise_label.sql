WITH tx AS (SELECT DISTINCT * FROM new_transactions),
d AS (SELECT range::INTEGER AS day FROM range(0, (SELECT max(TX_TIME_DAYS) FROM tx))),
term AS (SELECT day, id FROM (
    SELECT day, id, row_number() OVER (PARTITION BY day ORDER BY (((('0x' || substr(md5(concat_ws(':', 'terminal', '42', day, id)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0), id) AS rn
    FROM d, (SELECT DISTINCT TERMINAL_ID AS id FROM terminal_profiles)) WHERE rn <= 2),
cust AS (SELECT day, id FROM (
    SELECT day, id, row_number() OVER (PARTITION BY day ORDER BY (((('0x' || substr(md5(concat_ws(':', 'customer', '42', day, id)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0), id) AS rn
    FROM d, (SELECT DISTINCT CUSTOMER_ID AS id FROM customer_profiles)) WHERE rn <= 3),
s2 AS (SELECT tx.TRANSACTION_ID, count(*) AS hits FROM tx JOIN term
       ON tx.TERMINAL_ID = term.id AND tx.TX_TIME_DAYS >= term.day AND tx.TX_TIME_DAYS < term.day + 28
       GROUP BY 1),
pool AS (SELECT cust.day, tx.TRANSACTION_ID FROM tx JOIN cust
         ON tx.CUSTOMER_ID = cust.id AND tx.TX_TIME_DAYS >= cust.day AND tx.TX_TIME_DAYS < cust.day + 14),
ranked AS (SELECT day, TRANSACTION_ID,
                  row_number() OVER (PARTITION BY day ORDER BY (((('0x' || substr(md5(concat_ws(':', 'pick', '42', day, TRANSACTION_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0), TRANSACTION_ID) AS rn,
                  count(*) OVER (PARTITION BY day) AS n FROM pool),
s3 AS (SELECT TRANSACTION_ID, count(*) AS picks FROM ranked WHERE rn <= floor(n / 3) GROUP BY 1),
flags AS (SELECT tx.*, CASE WHEN TX_AMOUNT > 220 THEN 1 ELSE 0 END AS s1,
                 coalesce(s2.hits, 0) AS hits, coalesce(s3.picks, 0) AS picks
          FROM tx LEFT JOIN s2 USING (TRANSACTION_ID) LEFT JOIN s3 USING (TRANSACTION_ID))
SELECT TRANSACTION_ID, picks::INTEGER AS picks,
       CASE picks WHEN 0 THEN TX_AMOUNT WHEN 1 THEN TX_AMOUNT * 5 WHEN 2 THEN TX_AMOUNT * 5 * 5
                  WHEN 3 THEN TX_AMOUNT * 5 * 5 * 5 ELSE TX_AMOUNT * 5 * 5 * 5 * 5 END AS TX_AMOUNT,
       CASE WHEN picks > 0 THEN 1 ELSE 0 END AS compromised
FROM flags
