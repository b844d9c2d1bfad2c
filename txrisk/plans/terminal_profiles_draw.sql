WITH k AS (SELECT DISTINCT TERMINAL_ID FROM terminal_profiles)
SELECT TERMINAL_ID, 100 * (((('0x' || substr(md5(concat_ws(':', 't_x', '42', TERMINAL_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0) AS x_terminal_id, 100 * (((('0x' || substr(md5(concat_ws(':', 't_y', '42', TERMINAL_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0) AS y_terminal_id
FROM k
