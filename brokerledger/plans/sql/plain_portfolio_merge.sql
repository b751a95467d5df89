-- Portfolio after upserting pending credit movements in file and line order on product, policy, broker and start.
WITH t AS (
  SELECT batch_name, line_no,
       idmodalidad AS product_line, num_poliza AS policy,
       CASE WHEN regexp_full_match(num_anualidad, '[ +-]*[0-9]+[ +-]*') THEN TRY_CAST(replace(num_anualidad, ' ', '') AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(fecha_emision, '[ +-]*[0-9]+[ +-]*') AND length(trim(fecha_emision)) = 8 THEN CAST(try_strptime(trim(fecha_emision), '%Y%m%d') AS DATE) END AS issue_date,
       coalesce(CASE WHEN regexp_full_match(fecha_efecto, '[ +-]*[0-9]+[ +-]*') AND length(trim(fecha_efecto)) = 8 THEN CAST(try_strptime(trim(fecha_efecto), '%Y%m%d') AS DATE) END, CASE WHEN regexp_full_match(fecha_emision, '[ +-]*[0-9]+[ +-]*') AND length(trim(fecha_emision)) = 8 THEN CAST(try_strptime(trim(fecha_emision), '%Y%m%d') AS DATE) END) AS effective_date,
       coalesce(CASE WHEN regexp_full_match(fecha_vencimiento, '[ +-]*[0-9]+[ +-]*') AND length(trim(fecha_vencimiento)) = 8 THEN CAST(try_strptime(trim(fecha_vencimiento), '%Y%m%d') AS DATE) END, DATE '2200-01-01') AS expiry_date,
       CASE WHEN regexp_full_match(idtipo_mov, '[ +-]*[0-9]+[ +-]*') THEN TRY_CAST(replace(idtipo_mov, ' ', '') AS INTEGER) END AS movement_type,
       CAST(CASE WHEN regexp_full_match(porc_intermediacion, '[ +-]*[0-9,]+[ +-]*') THEN TRY_CAST(replace(replace(porc_intermediacion, ' ', ''), ',', '.') AS DECIMAL(30,3)) END * 100 AS DECIMAL(30,3)) AS share,
       CASE WHEN idmediador IS NOT NULL THEN CASE WHEN length(trim(idmediador)) >= 4 THEN trim(idmediador) ELSE lpad(trim(idmediador), 4, '0') END || '-' ||
            CASE WHEN idsubclave IS NULL OR trim(idsubclave) = '' THEN '0000' ELSE CASE WHEN length(trim(idsubclave)) >= 4 THEN trim(idsubclave) ELSE lpad(trim(idsubclave), 4, '0') END END END AS broker_key,
       CASE WHEN CASE WHEN regexp_full_match(idpais, '[ +-]*[0-9]+[ +-]*') THEN TRY_CAST(replace(idpais, ' ', '') AS INTEGER) END BETWEEN 1 AND 52 THEN 116 ELSE CASE WHEN regexp_full_match(idpais, '[ +-]*[0-9]+[ +-]*') THEN TRY_CAST(replace(idpais, ' ', '') AS INTEGER) END END AS country_id,
         CASE WHEN CASE WHEN regexp_full_match(fecha_ini, '[0-9]{8}') THEN CAST(try_strptime(fecha_ini, '%Y%m%d') AS DATE) END IS NULL AND CASE WHEN regexp_full_match(fecha_fin, '[0-9]{8}') THEN CAST(try_strptime(fecha_fin, '%Y%m%d') AS DATE) END IS NOT NULL THEN CASE WHEN regexp_full_match(fecha_fin, '[0-9]{8}') THEN CAST(try_strptime(fecha_fin, '%Y%m%d') AS DATE) END
            WHEN CASE WHEN regexp_full_match(fecha_fin, '[0-9]{8}') THEN CAST(try_strptime(fecha_fin, '%Y%m%d') AS DATE) END IS NULL AND CASE WHEN regexp_full_match(fecha_ini, '[0-9]{8}') THEN CAST(try_strptime(fecha_ini, '%Y%m%d') AS DATE) END > CASE WHEN regexp_full_match(fecha_vencimiento, '[0-9]{8}') THEN CAST(try_strptime(fecha_vencimiento, '%Y%m%d') AS DATE) END THEN CASE WHEN regexp_full_match(fecha_vencimiento, '[0-9]{8}') THEN CAST(try_strptime(fecha_vencimiento, '%Y%m%d') AS DATE) END
            WHEN CASE WHEN regexp_full_match(fecha_ini, '[0-9]{8}') THEN CAST(try_strptime(fecha_ini, '%Y%m%d') AS DATE) END IS NOT NULL THEN CASE WHEN regexp_full_match(fecha_ini, '[0-9]{8}') THEN CAST(try_strptime(fecha_ini, '%Y%m%d') AS DATE) END
            WHEN CASE WHEN regexp_full_match(fecha_efecto, '[0-9]{8}') THEN CAST(try_strptime(fecha_efecto, '%Y%m%d') AS DATE) END IS NOT NULL THEN CASE WHEN regexp_full_match(fecha_efecto, '[0-9]{8}') THEN CAST(try_strptime(fecha_efecto, '%Y%m%d') AS DATE) END
            ELSE CASE WHEN regexp_full_match(fecha_emision, '[0-9]{8}') THEN CAST(try_strptime(fecha_emision, '%Y%m%d') AS DATE) END END AS start_date,
         coalesce(CASE WHEN regexp_full_match(fecha_fin, '[0-9]{8}') THEN CAST(try_strptime(fecha_fin, '%Y%m%d') AS DATE) END, CASE WHEN regexp_full_match(fecha_vencimiento, '[0-9]{8}') THEN CAST(try_strptime(fecha_vencimiento, '%Y%m%d') AS DATE) END) AS end_date,
         CASE WHEN CASE WHEN regexp_full_match(trim(idpais), '[0-9]+') THEN TRY_CAST(trim(idpais) AS INTEGER) END BETWEEN 1 AND 52 OR CASE WHEN regexp_full_match(trim(idpais), '[0-9]+') THEN TRY_CAST(trim(idpais) AS INTEGER) END IN (SELECT DISTINCT TRY_CAST(trim(parent_code) AS INTEGER) AS c FROM ref_codes WHERE domain = 'classifier' AND code = 'ID Paises' AND regexp_full_match(trim(parent_code), '[0-9]+')) THEN 'PENDIENTE' ELSE 'ERROR_PAIS' END AS status
  FROM credit_movements
), p AS (
  SELECT *, row_number() OVER (PARTITION BY product_line, policy, broker_key, start_date ORDER BY batch_name DESC, line_no DESC) AS r
  FROM t WHERE status = 'PENDIENTE'
)
SELECT product_line, policy, broker_key, start_date, year, effective_date, expiry_date, end_date, share, country_id, batch_name AS source_batch
FROM p
WHERE r = 1 OR product_line IS NULL OR policy IS NULL OR broker_key IS NULL OR start_date IS NULL
