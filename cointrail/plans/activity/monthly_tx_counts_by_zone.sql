SELECT zone_name, strftime(timezone(zone_name, to_timestamp(epoch_s)), '%Y-%m') AS month_label,
       count(*) AS tx_count
FROM (SELECT epoch_s,
             unnest(['UTC', 'Europe/London', 'America/Los_Angeles', 'Asia/Kolkata']) AS zone_name
      FROM ledger_tx WHERE epoch_s BETWEEN 0 AND 4294967295)
GROUP BY zone_name, month_label
