-- Product line, policy and order id of every receipt row.
SELECT batch_name, line_no, substr(cod_operacion, 1, 3) AS product_line, substr(cod_operacion, 4, 8) AS policy,
       substr(cod_operacion, 1, 11) || CASE WHEN length(num_recibo) >= 6 THEN substr(num_recibo, 1, 6) ELSE lpad(num_recibo, 6, '0') END AS order_id
FROM receipt_movements
