-- Booked credits of known periods as signed ledger entries.
SELECT c.credit_id, c.period_id, c.order_id,
       CASE WHEN c.situation IN ('12', '22') THEN 'X' ELSE 'Y' END AS state,
       CASE WHEN c.value > 0 THEN 'P' ELSE 'E' END AS indicator,
       CAST(c.value AS DECIMAL(18,3)) AS amount,
       substring(c.order_id, 1, 3) AS product_line,
       substring(c.order_id, 4, 8) AS policy,
       lpad(coalesce(c.receipt_number, '0'), 6, '0') AS receipt,
       c.compensation_date AS document_date,
       c.compensation_date AS posting_date,
       c.unit_type AS currency
FROM commission_credits c
WHERE c.period_id IN (SELECT period_id FROM periods)
  AND c.value IS NOT NULL AND c.value <> 0
  AND (c.exclude_flag IS NULL OR c.exclude_flag <> 1)
  AND c.credit_name IN ('Comision Emision', 'Comision Cartera', 'Comision Cobro',
                        'Sobrecomision', 'Rappel', 'Comision Servicio')
  AND c.movement_type IN (12, 13, 15, 21, 55, 60, 61, 62, 70)
