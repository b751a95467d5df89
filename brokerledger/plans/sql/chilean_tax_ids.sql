-- Chilean tax ids with a hyphen before the check character.
SELECT broker_id,
       CASE WHEN country_id = 151 AND tax_id IS NOT NULL AND tax_id <> ''
                 AND substring(tax_id, length(tax_id) - 1, 1) <> '-'
            THEN substring(tax_id, 1, length(tax_id) - 1) || '-' || substring(tax_id, length(tax_id), 1)
            ELSE tax_id END AS tax_id,
       CASE WHEN country_id = 151 AND tax_id IS NOT NULL AND tax_id <> ''
                 AND substring(tax_id, length(tax_id) - 1, 1) <> '-'
            THEN TRUE ELSE FALSE END AS changed
FROM brokers
