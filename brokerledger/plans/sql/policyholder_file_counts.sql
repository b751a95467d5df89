-- Per policyholder file: policies inserted, overwritten, and rows rejected as repeated policies.
WITH f AS (
  SELECT *, count(*) OVER (PARTITION BY batch_name, num_poliza) AS n FROM policyholder_feed
), o AS (
  SELECT *,
         row_number() OVER (PARTITION BY num_poliza ORDER BY batch_name, line_no) AS pos,
         first_value(tomador) OVER (PARTITION BY num_poliza ORDER BY batch_name, line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_holder,
         last_value(tomador IGNORE NULLS) OVER (PARTITION BY num_poliza ORDER BY batch_name, line_no
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
  FROM f WHERE n = 1
), a AS (
  SELECT batch_name, pos = 1 AS inserted,
         coalesce(pos > 1 AND first_holder IS NOT NULL AND tomador IS NOT NULL AND tomador <> stored, false) AS changed,
         false AS rejected
  FROM o
  UNION ALL
  SELECT batch_name, false, false, true FROM f WHERE n > 1
)
SELECT batch_name, count(*) FILTER (WHERE inserted) AS inserted, count(*) FILTER (WHERE changed) AS changed,
       count(*) FILTER (WHERE rejected) AS rejected
FROM a GROUP BY batch_name
