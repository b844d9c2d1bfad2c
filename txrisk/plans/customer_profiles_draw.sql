WITH k AS (SELECT DISTINCT CUSTOMER_ID FROM customer_profiles)
SELECT CUSTOMER_ID,
       100 * (((('0x' || substr(md5(concat_ws(':', 'c_x', '42', CUSTOMER_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0) AS x_customer_id,
       100 * (((('0x' || substr(md5(concat_ws(':', 'c_y', '42', CUSTOMER_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0) AS y_customer_id,
       5 + 95 * (((('0x' || substr(md5(concat_ws(':', 'c_mean', '42', CUSTOMER_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0) AS mean_amount,
       (5 + 95 * (((('0x' || substr(md5(concat_ws(':', 'c_mean', '42', CUSTOMER_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0)) / 2 AS std_amount,
       4 * (((('0x' || substr(md5(concat_ws(':', 'c_rate', '42', CUSTOMER_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0) AS mean_nb_tx_per_day
FROM k
