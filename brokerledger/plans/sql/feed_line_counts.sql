-- Lines per feed file before and after removing exact repeats, NULL equal to NULL.
SELECT 'commission_lines' AS feed, a.batch_name, a.total_lines, d.distinct_lines
FROM (SELECT batch_name, count(*) AS total_lines FROM commission_lines GROUP BY batch_name) a
JOIN (SELECT batch_name, count(*) AS distinct_lines FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM commission_lines) GROUP BY batch_name) d
  ON d.batch_name = a.batch_name
UNION ALL
SELECT 'receipt_movements' AS feed, a.batch_name, a.total_lines, d.distinct_lines
FROM (SELECT batch_name, count(*) AS total_lines FROM receipt_movements GROUP BY batch_name) a
JOIN (SELECT batch_name, count(*) AS distinct_lines FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM receipt_movements) GROUP BY batch_name) d
  ON d.batch_name = a.batch_name
UNION ALL
SELECT 'credit_movements' AS feed, a.batch_name, a.total_lines, d.distinct_lines
FROM (SELECT batch_name, count(*) AS total_lines FROM credit_movements GROUP BY batch_name) a
JOIN (SELECT batch_name, count(*) AS distinct_lines FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM credit_movements) GROUP BY batch_name) d
  ON d.batch_name = a.batch_name
UNION ALL
SELECT 'surety_movements' AS feed, a.batch_name, a.total_lines, d.distinct_lines
FROM (SELECT batch_name, count(*) AS total_lines FROM surety_movements GROUP BY batch_name) a
JOIN (SELECT batch_name, count(*) AS distinct_lines FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM surety_movements) GROUP BY batch_name) d
  ON d.batch_name = a.batch_name
