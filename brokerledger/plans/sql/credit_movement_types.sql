-- Typed credit movements: guarded casts, fallbacks, padded broker keys, folded country.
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
       CASE WHEN CASE WHEN regexp_full_match(idpais, '[ +-]*[0-9]+[ +-]*') THEN TRY_CAST(replace(idpais, ' ', '') AS INTEGER) END BETWEEN 1 AND 52 THEN 116 ELSE CASE WHEN regexp_full_match(idpais, '[ +-]*[0-9]+[ +-]*') THEN TRY_CAST(replace(idpais, ' ', '') AS INTEGER) END END AS country_id
FROM credit_movements
