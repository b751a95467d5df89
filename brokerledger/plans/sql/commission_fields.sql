-- Every commission line of at least 148 characters sliced into its 22 typed fields.
SELECT
  batch_name,
  line_no,
  substr(line, 1, 6) AS close_month,
  substr(line, 7, 1) AS company,
  CASE WHEN regexp_full_match(substr(line, 8, 3), '[0-9]+') THEN CAST(substr(line, 8, 3) AS INTEGER) END AS country_id,
  substr(line, 11, 11) AS policy,
  CASE WHEN regexp_full_match(substr(line, 22, 8), '[0-9]{8}') THEN CAST(try_strptime(substr(line, 22, 8), '%Y%m%d') AS DATE) END AS annuity_date,
  substr(line, 30, 2) AS guarantee,
  substr(line, 32, 1) AS risk,
  substr(line, 33, 1) AS channel,
  substr(line, 34, 4) AS broker_code,
  substr(line, 38, 3) AS broker_type,
  substr(line, 41, 3) AS commission_type,
  substr(line, 44, 3) AS invoice_type,
  substr(line, 47, 8) AS invoice_number,
  substr(line, 55, 3) AS currency,
  CASE WHEN regexp_full_match(substr(line, 58, 8), '[0-9]{8}') THEN CAST(try_strptime(substr(line, 58, 8), '%Y%m%d') AS DATE) END AS movement_date,
  CASE WHEN regexp_full_match(substr(line, 66, 4), '[0-9]+') THEN CAST(substr(line, 66, 4) AS INTEGER) END AS movement_number,
  CASE WHEN regexp_full_match(substr(line, 70, 3), '[0-9]+') THEN CAST(substr(line, 70, 3) AS INTEGER) END AS movement_type,
  substr(line, 73, 4) AS sub_code,
  CASE WHEN regexp_full_match(substr(line, 77, 17), '[0-9]{17}') AND substr(line, 94, 1) = '0' THEN CAST(substr(line, 77, 15) || '.' || substr(line, 92, 2) AS DECIMAL(18,3))
       WHEN regexp_full_match(substr(line, 77, 17), '[0-9]{17}') AND substr(line, 94, 1) = 'p' THEN -CAST(substr(line, 77, 15) || '.' || substr(line, 92, 2) AS DECIMAL(18,3)) END AS issued_amount,
  CASE WHEN regexp_full_match(substr(line, 95, 17), '[0-9]{17}') AND substr(line, 112, 1) = '0' THEN CAST(substr(line, 95, 15) || '.' || substr(line, 110, 2) AS DECIMAL(18,3))
       WHEN regexp_full_match(substr(line, 95, 17), '[0-9]{17}') AND substr(line, 112, 1) = 'p' THEN -CAST(substr(line, 95, 15) || '.' || substr(line, 110, 2) AS DECIMAL(18,3)) END AS issued_commission,
  CASE WHEN regexp_full_match(substr(line, 113, 17), '[0-9]{17}') AND substr(line, 130, 1) = '0' THEN CAST(substr(line, 113, 15) || '.' || substr(line, 128, 2) AS DECIMAL(18,3))
       WHEN regexp_full_match(substr(line, 113, 17), '[0-9]{17}') AND substr(line, 130, 1) = 'p' THEN -CAST(substr(line, 113, 15) || '.' || substr(line, 128, 2) AS DECIMAL(18,3)) END AS collected_amount,
  CASE WHEN regexp_full_match(substr(line, 131, 17), '[0-9]{17}') AND substr(line, 148, 1) = '0' THEN CAST(substr(line, 131, 15) || '.' || substr(line, 146, 2) AS DECIMAL(18,3))
       WHEN regexp_full_match(substr(line, 131, 17), '[0-9]{17}') AND substr(line, 148, 1) = 'p' THEN -CAST(substr(line, 131, 15) || '.' || substr(line, 146, 2) AS DECIMAL(18,3)) END AS collected_commission
FROM commission_lines
WHERE length(line) >= 148
