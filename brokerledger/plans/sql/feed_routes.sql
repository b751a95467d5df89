-- Every distinct file name of the five feeds with its flow and row count.
WITH n AS (
  SELECT batch_name FROM commission_lines UNION ALL SELECT batch_name FROM receipt_movements
  UNION ALL SELECT batch_name FROM credit_movements UNION ALL SELECT batch_name FROM surety_movements
  UNION ALL SELECT batch_name FROM policyholder_feed
)
SELECT batch_name,
       CASE WHEN batch_name LIKE '%MVCAR%' THEN 'credit' WHEN batch_name LIKE '%MVFID%' THEN 'surety'
            WHEN batch_name LIKE '%COMRM%' THEN 'commission' ELSE 'none' END AS flow,
       count(*) AS rows
FROM n GROUP BY batch_name
