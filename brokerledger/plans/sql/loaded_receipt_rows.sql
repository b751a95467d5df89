-- Valid receipt rows loaded because no earlier file loaded their seven-column history key.
WITH n AS (
  SELECT *,
         replace(regexp_replace(importe_total_recibo, '^ +', ''), ',', '.') AS c_total,
         replace(regexp_replace(importe_cobrado, '^ +', ''), ',', '.') AS c_cobrado,
         replace(regexp_replace(tipo_cambio, '^ +', ''), ',', '.') AS c_cambio,
         replace(regexp_replace(importe_mvto_riesgo, '^ +', ''), ',', '.') AS c_riesgo
  FROM receipt_movements
), q AS (
  SELECT n.*,
         CASE WHEN fecha_datos IS NULL OR trim(fecha_datos) = '' OR cod_operacion IS NULL OR trim(cod_operacion) = '' OR num_recibo IS NULL OR trim(num_recibo) = '' OR tipo_mvto IS NULL OR trim(tipo_mvto) = '' OR fecha_mvto IS NULL OR trim(fecha_mvto) = '' OR tipo_recibo IS NULL OR trim(tipo_recibo) = '' OR c_cobrado IS NULL OR trim(c_cobrado) = '' OR situacion_recibo IS NULL OR trim(situacion_recibo) = '' OR iddivisa IS NULL OR trim(iddivisa) = '' OR num_periodo IS NULL OR trim(num_periodo) = '' OR cod_riesgo IS NULL OR trim(cod_riesgo) = '' OR c_riesgo IS NULL OR trim(c_riesgo) = '' THEN 'required'
              WHEN coalesce(regexp_matches(fecha_datos, '[^0-9]'), false) OR coalesce(regexp_matches(fecha_mvto, '[^0-9]'), false) OR coalesce(regexp_matches(fecha_efecto_anualidad, '[^0-9]'), false) OR coalesce(regexp_matches(fecha_situacion, '[^0-9]'), false) OR coalesce(regexp_matches(fecha_pago, '[^0-9]'), false) OR coalesce(regexp_matches(fecha_cobro, '[^0-9]'), false) OR coalesce(regexp_matches(fecha_emision, '[^0-9]'), false) THEN 'date'
              WHEN coalesce(regexp_matches(num_recibo, '[^0-9.]'), false) OR coalesce(regexp_matches(tipo_mvto, '[^0-9.]'), false) OR coalesce(regexp_matches(num_mvto, '[^0-9.]'), false) OR coalesce(regexp_matches(tipo_recibo, '[^0-9.]'), false) OR coalesce(regexp_matches(situacion_recibo, '[^0-9.]'), false) OR coalesce(regexp_matches(iddivisa, '[^0-9.]'), false) OR coalesce(regexp_matches(idpais, '[^0-9.]'), false) OR coalesce(regexp_matches(num_periodo, '[^0-9.]'), false) OR coalesce(regexp_matches(id_formapago, '[^0-9.]'), false) OR coalesce(regexp_matches(cod_riesgo, '[^0-9.]'), false) OR coalesce(regexp_matches(cod_gravamen, '[^0-9.]'), false) OR coalesce(regexp_matches(cod_aval, '[^0-9.]'), false) OR coalesce(regexp_matches(c_cambio, '[^0-9.]'), false) OR coalesce(regexp_matches(c_total, '[^0-9.-]'), false) OR coalesce(regexp_matches(c_cobrado, '[^0-9.-]'), false) OR coalesce(regexp_matches(c_riesgo, '[^0-9.-]'), false) OR coalesce(regexp_matches(num_recibo_real, '[^0-9.-]'), false) THEN 'number'
              WHEN coalesce(fecha_datos <> '' AND (length(fecha_datos) <> 8 OR try_strptime(fecha_datos, '%Y%m%d') IS NULL), false) OR coalesce(fecha_mvto <> '' AND (length(fecha_mvto) <> 8 OR try_strptime(fecha_mvto, '%Y%m%d') IS NULL), false) OR coalesce(fecha_efecto_anualidad <> '' AND (length(fecha_efecto_anualidad) <> 8 OR try_strptime(fecha_efecto_anualidad, '%Y%m%d') IS NULL), false) OR coalesce(fecha_situacion <> '' AND (length(fecha_situacion) <> 8 OR try_strptime(fecha_situacion, '%Y%m%d') IS NULL), false) OR coalesce(fecha_pago <> '' AND (length(fecha_pago) <> 8 OR try_strptime(fecha_pago, '%Y%m%d') IS NULL), false) OR coalesce(fecha_cobro <> '' AND (length(fecha_cobro) <> 8 OR try_strptime(fecha_cobro, '%Y%m%d') IS NULL), false) OR coalesce(fecha_emision <> '' AND (length(fecha_emision) <> 8 OR try_strptime(fecha_emision, '%Y%m%d') IS NULL), false) OR coalesce(NOT regexp_full_match(num_recibo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(tipo_mvto, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(num_mvto, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(tipo_recibo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(situacion_recibo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(iddivisa, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(idpais, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(num_periodo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(id_formapago, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(cod_riesgo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(cod_gravamen, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(cod_aval, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(c_cambio, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(c_total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(c_cobrado, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(c_riesgo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) OR coalesce(NOT regexp_full_match(num_recibo_real, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) THEN 'cast' END AS reason
  FROM n
), v AS (
  SELECT batch_name, fecha_datos, cod_operacion, num_recibo, tipo_mvto, desc_mvto, num_mvto, fecha_mvto, tipo_recibo, desc_tipo_recibo, fecha_efecto_anualidad, fecha_situacion, fecha_pago, fecha_cobro, fecha_emision, importe_total_recibo, importe_cobrado, ind_fraccion, situacion_recibo, desc_situacion_recibo, iddivisa, idcompania, idpais, num_periodo, id_formapago, tipo_cambio, idfiscal_asegurado, nombre_empresa, cod_riesgo, cod_gravamen, importe_mvto_riesgo, cod_aval, cod_garantia, num_recibo_real, min(line_no) AS line_no FROM q WHERE reason IS NULL GROUP BY ALL
), f AS (
  SELECT cod_operacion, cod_aval, num_recibo, num_mvto, cod_gravamen, cod_riesgo, tipo_mvto, min(batch_name) AS first_file FROM v WHERE cod_operacion IS NOT NULL AND cod_aval IS NOT NULL AND num_recibo IS NOT NULL AND num_mvto IS NOT NULL AND cod_gravamen IS NOT NULL AND cod_riesgo IS NOT NULL AND tipo_mvto IS NOT NULL GROUP BY ALL
), loaded AS (
  SELECT v.* FROM v LEFT JOIN f ON f.cod_operacion = v.cod_operacion AND f.cod_aval = v.cod_aval AND f.num_recibo = v.num_recibo AND f.num_mvto = v.num_mvto AND f.cod_gravamen = v.cod_gravamen AND f.cod_riesgo = v.cod_riesgo AND f.tipo_mvto = v.tipo_mvto
  WHERE NOT (v.cod_operacion IS NOT NULL AND v.cod_aval IS NOT NULL AND v.num_recibo IS NOT NULL AND v.num_mvto IS NOT NULL AND v.cod_gravamen IS NOT NULL AND v.cod_riesgo IS NOT NULL AND v.tipo_mvto IS NOT NULL) OR v.batch_name = f.first_file
)
SELECT batch_name, line_no FROM loaded
