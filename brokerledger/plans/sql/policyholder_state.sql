-- Policyholder table after applying the files in name order: repeats in a file rejected, inserts, holder-name overwrites.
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
  SELECT *, pos = 1 AS inserted,
         coalesce(pos > 1 AND first_holder IS NOT NULL AND tomador IS NOT NULL AND tomador <> stored, false) AS changed
  FROM o
), last_applied AS (
  SELECT *, row_number() OVER (PARTITION BY num_poliza ORDER BY batch_name DESC, line_no DESC) AS r
  FROM a WHERE inserted OR changed
)
SELECT num_poliza, idmodalidad, tomador, estado, batch_name AS last_batch FROM last_applied WHERE r = 1
