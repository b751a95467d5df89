-- Live monthly period lying within each valid close month of the commission lines.
WITH m AS (
  SELECT DISTINCT substr(line, 1, 6) AS close_month FROM commission_lines
  WHERE regexp_full_match(substr(line, 1, 6), '[0-9]{6}')
    AND try_strptime(substr(line, 1, 6) || '01', '%Y%m%d') IS NOT NULL
), m2 AS (
  SELECT close_month, CAST(strptime(close_month || '01', '%Y%m%d') AS DATE) AS first_day FROM m
)
SELECT m2.close_month, CAST(max(p.period_id) AS BIGINT) AS period_id
FROM m2 LEFT JOIN periods p
  ON p.calendar_name = 'Mensual' AND p.removed_at = TIMESTAMP '2200-01-01 00:00:00'
 AND p.start_date >= m2.first_day AND p.end_date <= m2.first_day + INTERVAL 1 MONTH
GROUP BY m2.close_month
