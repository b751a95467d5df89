-- Account group per vendor candidate from entity and the broker's country.
WITH cand AS (
    SELECT b.broker_id, s.setting_id, s.entity, b.country_id
    FROM brokers b
    JOIN finance_settings s
      ON upper(trim(b.business_unit)) = upper(trim(s.business_unit))
     AND upper(trim(b.channel)) = upper(trim(s.channel))
    WHERE b.removed_at = TIMESTAMP '2200-01-01 00:00:00'
), c AS (
    SELECT code, min(iso_code) AS iso_code, bool_or(is_eu) AS is_eu
    FROM ref_codes WHERE domain = 'country' GROUP BY code
)
SELECT cand.broker_id, cand.setting_id,
       CASE WHEN cand.entity IN ('CE01', 'CE14') THEN
                CASE WHEN c.iso_code = 'ES' THEN 'PNAC' WHEN c.is_eu THEN 'PRUE' ELSE 'PEXT' END
            WHEN cand.entity = 'CE03' THEN
                CASE WHEN c.iso_code = 'PT' THEN 'PNAC' WHEN c.is_eu THEN 'PRUE' ELSE 'PEXT' END
            ELSE 'PLAT' END AS account_group
FROM cand LEFT JOIN c ON c.code = CAST(cand.country_id AS VARCHAR)
