-- Broker interval of every credit movement from its start, end, effective, expiry and issue dates.
WITH i AS (
  SELECT batch_name, line_no,
         CASE WHEN CASE WHEN regexp_full_match(fecha_ini, '[0-9]{8}') THEN CAST(try_strptime(fecha_ini, '%Y%m%d') AS DATE) END IS NULL AND CASE WHEN regexp_full_match(fecha_fin, '[0-9]{8}') THEN CAST(try_strptime(fecha_fin, '%Y%m%d') AS DATE) END IS NOT NULL THEN CASE WHEN regexp_full_match(fecha_fin, '[0-9]{8}') THEN CAST(try_strptime(fecha_fin, '%Y%m%d') AS DATE) END
            WHEN CASE WHEN regexp_full_match(fecha_fin, '[0-9]{8}') THEN CAST(try_strptime(fecha_fin, '%Y%m%d') AS DATE) END IS NULL AND CASE WHEN regexp_full_match(fecha_ini, '[0-9]{8}') THEN CAST(try_strptime(fecha_ini, '%Y%m%d') AS DATE) END > CASE WHEN regexp_full_match(fecha_vencimiento, '[0-9]{8}') THEN CAST(try_strptime(fecha_vencimiento, '%Y%m%d') AS DATE) END THEN CASE WHEN regexp_full_match(fecha_vencimiento, '[0-9]{8}') THEN CAST(try_strptime(fecha_vencimiento, '%Y%m%d') AS DATE) END
            WHEN CASE WHEN regexp_full_match(fecha_ini, '[0-9]{8}') THEN CAST(try_strptime(fecha_ini, '%Y%m%d') AS DATE) END IS NOT NULL THEN CASE WHEN regexp_full_match(fecha_ini, '[0-9]{8}') THEN CAST(try_strptime(fecha_ini, '%Y%m%d') AS DATE) END
            WHEN CASE WHEN regexp_full_match(fecha_efecto, '[0-9]{8}') THEN CAST(try_strptime(fecha_efecto, '%Y%m%d') AS DATE) END IS NOT NULL THEN CASE WHEN regexp_full_match(fecha_efecto, '[0-9]{8}') THEN CAST(try_strptime(fecha_efecto, '%Y%m%d') AS DATE) END
            ELSE CASE WHEN regexp_full_match(fecha_emision, '[0-9]{8}') THEN CAST(try_strptime(fecha_emision, '%Y%m%d') AS DATE) END END AS start_date,
         coalesce(CASE WHEN regexp_full_match(fecha_fin, '[0-9]{8}') THEN CAST(try_strptime(fecha_fin, '%Y%m%d') AS DATE) END, CASE WHEN regexp_full_match(fecha_vencimiento, '[0-9]{8}') THEN CAST(try_strptime(fecha_vencimiento, '%Y%m%d') AS DATE) END) AS end_date
  FROM credit_movements
)
SELECT batch_name, line_no, start_date, end_date, CASE WHEN start_date = end_date THEN 0 ELSE 1 END AS active FROM i
