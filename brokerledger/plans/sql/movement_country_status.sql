-- Pending or country-error status of every credit and surety movement.
SELECT 'credit' AS feed, batch_name, line_no, CASE WHEN CASE WHEN regexp_full_match(trim(idpais), '[0-9]+') THEN TRY_CAST(trim(idpais) AS INTEGER) END BETWEEN 1 AND 52 OR CASE WHEN regexp_full_match(trim(idpais), '[0-9]+') THEN TRY_CAST(trim(idpais) AS INTEGER) END IN (SELECT DISTINCT TRY_CAST(trim(parent_code) AS INTEGER) AS c FROM ref_codes WHERE domain = 'classifier' AND code = 'ID Paises' AND regexp_full_match(trim(parent_code), '[0-9]+')) THEN 'PENDIENTE' ELSE 'ERROR_PAIS' END AS status FROM credit_movements
UNION ALL
SELECT 'surety' AS feed, batch_name, line_no, CASE WHEN CASE WHEN regexp_full_match(trim(idpais), '[0-9]+') THEN TRY_CAST(trim(idpais) AS INTEGER) END BETWEEN 1 AND 52 OR CASE WHEN regexp_full_match(trim(idpais), '[0-9]+') THEN TRY_CAST(trim(idpais) AS INTEGER) END IN (SELECT DISTINCT TRY_CAST(trim(parent_code) AS INTEGER) AS c FROM ref_codes WHERE domain = 'classifier' AND code = 'ID Paises' AND regexp_full_match(trim(parent_code), '[0-9]+')) THEN 'PENDIENTE' ELSE 'ERROR_PAIS' END AS status FROM surety_movements
