-- Commission line country replaced by its live broker's country when that is 116 or 151 and differs.
WITH f AS (
  SELECT batch_name, line_no, substr(line, 34, 4) AS broker_code, substr(line, 73, 4) AS sub_code,
         CASE WHEN regexp_full_match(substr(line, 8, 3), '[0-9]+') THEN CAST(substr(line, 8, 3) AS INTEGER) END AS country_id
  FROM commission_lines WHERE length(line) >= 148
), b AS (
  SELECT broker_code, sub_code, country_id AS broker_country,
         row_number() OVER (PARTITION BY broker_code, sub_code ORDER BY broker_id) AS r
  FROM brokers WHERE removed_at = TIMESTAMP '2200-01-01 00:00:00'
), j AS (
  SELECT f.*, b.broker_country,
         coalesce(f.country_id IS NOT NULL AND b.broker_country IN (116, 151) AND b.broker_country <> f.country_id, false) AS corrected
  FROM f LEFT JOIN b ON b.broker_code = f.broker_code AND b.sub_code = f.sub_code AND b.r = 1
)
SELECT batch_name, line_no, CASE WHEN corrected THEN broker_country ELSE country_id END AS country_id, corrected
FROM j
