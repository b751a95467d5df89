-- Sent or not-applicable status of every full-width commission line.
WITH f AS (
  SELECT batch_name, line_no, substr(line, 41, 3) AS commission_type,
         CASE WHEN regexp_full_match(substr(line, 70, 3), '[0-9]+') THEN CAST(substr(line, 70, 3) AS INTEGER) END AS movement_type
  FROM commission_lines WHERE length(line) >= 148
)
SELECT batch_name, line_no, commission_type, movement_type,
       CASE WHEN commission_type IN ('014', '015') AND movement_type IN (2, 3) THEN 'ENVIADA' ELSE 'NO_APLICA' END AS status
FROM f
