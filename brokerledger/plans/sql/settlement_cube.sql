-- Settlement cube: header sums by month and currency, with month subtotals and a grand total.
WITH h AS (
WITH d AS (
  SELECT batch_name, line FROM commission_lines WHERE length(line) >= 148 GROUP BY batch_name, line
), f AS (
  SELECT batch_name,
         substr(line, 34, 4) AS broker_code, substr(line, 73, 4) AS sub_code,
         substr(line, 1, 6) AS close_month, substr(line, 55, 3) AS currency,
         substr(line, 41, 3) AS commission_type,
         CASE WHEN regexp_full_match(substr(line, 70, 3), '[0-9]+') THEN CAST(substr(line, 70, 3) AS INTEGER) END AS movement_type,
         CASE WHEN regexp_full_match(substr(line, 113, 17), '[0-9]{17}') AND substr(line, 130, 1) = '0' THEN CAST(substr(line, 113, 15) || '.' || substr(line, 128, 2) AS DECIMAL(18,3))
              WHEN regexp_full_match(substr(line, 113, 17), '[0-9]{17}') AND substr(line, 130, 1) = 'p' THEN -CAST(substr(line, 113, 15) || '.' || substr(line, 128, 2) AS DECIMAL(18,3)) END AS collected_amount,
         CASE WHEN regexp_full_match(substr(line, 131, 17), '[0-9]{17}') AND substr(line, 148, 1) = '0' THEN CAST(substr(line, 131, 15) || '.' || substr(line, 146, 2) AS DECIMAL(18,3))
              WHEN regexp_full_match(substr(line, 131, 17), '[0-9]{17}') AND substr(line, 148, 1) = 'p' THEN -CAST(substr(line, 131, 15) || '.' || substr(line, 146, 2) AS DECIMAL(18,3)) END AS collected_commission
  FROM d
), s AS (
  SELECT * FROM f WHERE commission_type IN ('014', '015') AND movement_type IN (2, 3)
), g AS (
  SELECT batch_name, broker_code, sub_code, close_month, currency,
         CAST(sum(collected_amount) AS DECIMAL(28,3)) AS collected_amount,
         CAST(sum(collected_commission) AS DECIMAL(28,3)) AS collected_commission,
         count(*) AS line_count
  FROM s GROUP BY batch_name, broker_code, sub_code, close_month, currency
), b AS (
  SELECT broker_code, sub_code, first_name, surname_or_company,
         row_number() OVER (PARTITION BY broker_code, sub_code ORDER BY broker_id) AS r
  FROM brokers WHERE removed_at = TIMESTAMP '2200-01-01 00:00:00'
)
SELECT g.batch_name, g.broker_code, g.sub_code, g.close_month, g.currency,
       CASE WHEN b.first_name IS NULL THEN b.surname_or_company ELSE b.first_name || ' ' || b.surname_or_company END AS broker_name,
       CASE WHEN regexp_full_match(g.close_month, '[0-9]{6}') THEN last_day(CAST(try_strptime(g.close_month || '01', '%Y%m%d') AS DATE)) END AS settlement_date,
       g.collected_amount, g.collected_commission, g.line_count
FROM g LEFT JOIN b ON b.broker_code = g.broker_code AND b.sub_code = g.sub_code AND b.r = 1
)
SELECT close_month, currency, CAST(sum(collected_amount) AS DECIMAL(38,3)) AS collected_amount,
       CAST(sum(collected_commission) AS DECIMAL(38,3)) AS collected_commission, count(*) AS headers
FROM h GROUP BY ROLLUP (close_month, currency)
