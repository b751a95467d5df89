-- Bank key, account and bank name from each live broker's IBAN.
WITH b AS (
    SELECT broker_id, regexp_replace(iban, '\s', '', 'g') AS iban
    FROM brokers WHERE removed_at = TIMESTAMP '2200-01-01 00:00:00'
), k AS (
    SELECT broker_id, iban, substring(iban, 1, 2) AS country, substring(iban, 5, 8) AS bank_key,
           CASE WHEN substring(iban, 1, 2) = 'PT' THEN substring(iban, 13, 11) ELSE substring(iban, 15) END AS account
    FROM b
), banks AS (
    SELECT code, parent_code, min(name) AS name FROM ref_codes WHERE domain = 'bank' GROUP BY code, parent_code
)
SELECT k.broker_id, k.iban, k.country, k.bank_key, k.account,
       CASE WHEN k.iban IS NULL THEN NULL
            ELSE coalesce(CASE WHEN k.country IN ('ES', 'PT') THEN banks.name END, 'NO_ENCONTRADO') END AS bank_name
FROM k LEFT JOIN banks ON banks.code = k.bank_key AND banks.parent_code = k.country
