-- Typed surety movements: guarded casts, normalised broker codes, open ends closed, cleaned holder names.
SELECT batch_name, line_no,
       CASE WHEN regexp_full_match(num_poliza, '[ +-]*[0-9]+[ +-]*') THEN TRY_CAST(replace(num_poliza, ' ', '') AS BIGINT) END AS policy,
       CASE WHEN regexp_full_match(num_aval_fianza, '[ +-]*[0-9,]+[ +-]*') THEN TRY_CAST(replace(replace(num_aval_fianza, ' ', ''), ',', '.') AS DECIMAL(30,0)) END AS bond,
       CASE WHEN regexp_full_match(num_aval_host, '[ +-]*[0-9,]+[ +-]*') THEN TRY_CAST(replace(replace(num_aval_host, ' ', ''), ',', '.') AS DECIMAL(30,0)) END AS host_bond,
       CASE WHEN regexp_full_match(fecha_efecto, '[ +-]*[0-9]+[ +-]*') AND length(trim(fecha_efecto)) = 8 THEN CAST(try_strptime(trim(fecha_efecto), '%Y%m%d') AS DATE) END AS effective_date,
       CASE WHEN CASE WHEN regexp_full_match(fecha_vencimiento, '[ +-]*[0-9]+[ +-]*') AND length(trim(fecha_vencimiento)) = 8 THEN CAST(try_strptime(trim(fecha_vencimiento), '%Y%m%d') AS DATE) END IS NULL OR CASE WHEN regexp_full_match(fecha_vencimiento, '[ +-]*[0-9]+[ +-]*') AND length(trim(fecha_vencimiento)) = 8 THEN CAST(try_strptime(trim(fecha_vencimiento), '%Y%m%d') AS DATE) END = DATE '2099-12-31' THEN DATE '2200-01-01' ELSE CASE WHEN regexp_full_match(fecha_vencimiento, '[ +-]*[0-9]+[ +-]*') AND length(trim(fecha_vencimiento)) = 8 THEN CAST(try_strptime(trim(fecha_vencimiento), '%Y%m%d') AS DATE) END END AS end_date,
       CASE WHEN regexp_full_match(idtipo_mov, '[ +-]*[0-9]+[ +-]*') THEN TRY_CAST(replace(idtipo_mov, ' ', '') AS INTEGER) END AS movement_type,
       CASE WHEN idmediador IS NULL THEN NULL
            WHEN regexp_matches(trim(idmediador), '[-_]') THEN CASE WHEN length(regexp_extract(trim(idmediador), '^([^-_]*)[-_]', 1)) >= 4 THEN regexp_extract(trim(idmediador), '^([^-_]*)[-_]', 1) ELSE lpad(regexp_extract(trim(idmediador), '^([^-_]*)[-_]', 1), 4, '0') END || '-' || CASE WHEN length(regexp_extract(trim(idmediador), '^[^-_]*[-_](.*)$', 1)) >= 4 THEN regexp_extract(trim(idmediador), '^[^-_]*[-_](.*)$', 1) ELSE lpad(regexp_extract(trim(idmediador), '^[^-_]*[-_](.*)$', 1), 4, '0') END
            WHEN length(trim(idmediador)) > 4 THEN '0000-0000'
            ELSE CASE WHEN length(trim(idmediador)) >= 4 THEN trim(idmediador) ELSE lpad(trim(idmediador), 4, '0') END || '-0000' END AS broker_key,
       regexp_replace(replace(replace(nombre_tomador, chr(9), ' '), '"', ''), ' +$', '') AS holder_name
FROM surety_movements
