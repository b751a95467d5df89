-- One vendor candidate per live broker and finance setting of its unit and channel.
SELECT b.broker_id, s.setting_id, s.entity, s.ledger_account, s.treasury_group
FROM brokers b
JOIN finance_settings s
  ON upper(trim(b.business_unit)) = upper(trim(s.business_unit))
 AND upper(trim(b.channel)) = upper(trim(s.channel))
WHERE b.removed_at = TIMESTAMP '2200-01-01 00:00:00'
