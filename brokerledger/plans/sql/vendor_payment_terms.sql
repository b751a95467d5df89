-- Payment method and terms per vendor candidate.
WITH cand AS (
    SELECT b.broker_id, s.setting_id, s.entity, b.country_id, b.payment_form, b.self_billing
    FROM brokers b
    JOIN finance_settings s
      ON upper(trim(b.business_unit)) = upper(trim(s.business_unit))
     AND upper(trim(b.channel)) = upper(trim(s.channel))
    WHERE b.removed_at = TIMESTAMP '2200-01-01 00:00:00'
), c AS (
    SELECT code, min(iso_code) AS iso_code, bool_or(is_eu) AS is_eu
    FROM ref_codes WHERE domain = 'country' GROUP BY code
), m AS (
    SELECT cand.broker_id, cand.setting_id,
           CASE WHEN cand.entity IN ('CE01', 'CE14') THEN
                    CASE WHEN cand.payment_form = 1 THEN 'E'
                         WHEN cand.payment_form = 2 THEN
                             CASE WHEN c.is_eu IS NOT TRUE THEN 'O'
                                  WHEN cand.self_billing THEN 'X' ELSE 'W' END
                         ELSE '' END
                WHEN cand.entity = 'CE03' AND c.iso_code = 'PT' THEN 'V'
                WHEN cand.payment_form = 1 THEN 'C'
                WHEN cand.payment_form = 2 THEN 'T'
                WHEN cand.payment_form = 3 THEN 'P'
                ELSE '' END AS method
    FROM cand LEFT JOIN c ON c.code = CAST(cand.country_id AS VARCHAR)
)
SELECT broker_id, setting_id, method, CASE WHEN method = '' THEN '' ELSE '000' || method END AS terms FROM m
