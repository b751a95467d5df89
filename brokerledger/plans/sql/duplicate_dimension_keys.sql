-- Lookup keys seen more than once in the live broker master and the classifier.
SELECT 'brokers' AS source, broker_code || '-' || sub_code AS key, count(*) AS occurrences
FROM brokers WHERE removed_at = TIMESTAMP '2200-01-01 00:00:00'
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'ref_codes' AS source, domain || ':' || code AS key, count(*) AS occurrences
FROM ref_codes GROUP BY 2 HAVING count(*) > 1
