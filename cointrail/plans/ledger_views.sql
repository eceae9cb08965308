-- The cleaned views that every query definition can use.
WITH RECURSIVE
outputs AS (SELECT DISTINCT tx_hash, n, value_btc, address FROM ledger_vout),
inputs AS (SELECT DISTINCT spending_tx, prev_tx, prev_n FROM ledger_vin),
times AS (
    SELECT tx_hash, epoch_s,
           make_timestamp(epoch_s * 1000000)::DATE AS tx_date,
           strftime(make_timestamp(epoch_s * 1000000), '%Y-%m') AS month_label
    FROM (SELECT tx_hash, min(epoch_s) AS epoch_s
          FROM ledger_tx WHERE epoch_s BETWEEN 1 AND 4294967295 GROUP BY tx_hash)),
declared AS (
    SELECT tx_hash, max(in_count) AS in_count, max(out_count) AS out_count
    FROM ledger_tx GROUP BY tx_hash),
timed_outputs AS (SELECT * FROM outputs JOIN times USING (tx_hash)),
spends AS (
    SELECT i.spending_tx, o.*
    FROM inputs i JOIN outputs o ON o.tx_hash = i.prev_tx AND o.n = i.prev_n),
unspent AS (
    SELECT * FROM outputs o
    WHERE NOT EXISTS (SELECT 1 FROM inputs i WHERE i.prev_tx = o.tx_hash AND i.prev_n = o.n)),
spent_totals AS (SELECT spending_tx, sum(value_btc) AS spent_btc FROM spends GROUP BY spending_tx),
flows AS (
    SELECT s.spending_tx, s.address AS from_address, o.address AS to_address,
           s.value_btc::DOUBLE * o.value_btc::DOUBLE / spent_btc::DOUBLE AS flow_btc
    FROM spends s JOIN spent_totals USING (spending_tx) JOIN outputs o ON o.tx_hash = s.spending_tx
    WHERE spent_btc > 0),
payments AS (
    SELECT DISTINCT s.address AS sender, o.address AS receiver
    FROM spends s JOIN outputs o ON o.tx_hash = s.spending_tx
    WHERE s.address IS NOT NULL AND o.address IS NOT NULL),
targets AS (SELECT DISTINCT address AS target FROM watchlist),
categories AS (
    SELECT address, arg_max(category, tag_id) AS category
    FROM address_tags WHERE category IS NOT NULL GROUP BY address),

spent_together AS (
    SELECT DISTINCT a.address, b.address AS other
    FROM spends a JOIN spends b USING (spending_tx) WHERE a.address <> b.address),
connected(address, member) AS (
    SELECT DISTINCT address, address FROM outputs o
    WHERE address IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM spent_together t
                      WHERE t.address = o.address AND other < t.address)
    UNION
    SELECT c.address, t.other FROM connected c JOIN spent_together t ON t.address = c.member),
wallets AS (
    SELECT member AS address, min(connected.address) AS wallet_id,
           count(*) OVER (PARTITION BY min(connected.address)) AS wallet_size
    FROM connected GROUP BY member),

tx_fields AS (
    SELECT *,
           if(regexp_full_match(f[3], ' *[+-]?[0-9]+ *'),
              try_cast(f[3] AS BIGINT), NULL) AS epoch_s,
           if(regexp_full_match(f[4], ' *[+-]?[0-9]+ *'), try_cast(f[4] AS INT), NULL) AS in_count,
           if(regexp_full_match(f[5], ' *[+-]?[0-9]+ *'), try_cast(f[5] AS INT), NULL) AS out_count
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM dump_tx)),
vout_fields AS (
    SELECT *,
           if(regexp_full_match(f[2], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
              try_cast(trim(f[2]) AS DECIMAL(16, 8)), NULL) AS value_btc,
           if(regexp_full_match(f[3], ' *[+-]?[0-9]+ *'), try_cast(f[3] AS INT), NULL) AS n
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM dump_vout)),
vin_fields AS (
    SELECT *, if(regexp_full_match(f[3], ' *[+-]?[0-9]+ *'), try_cast(f[3] AS INT), NULL) AS prev_n
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM dump_vin)),
tx_lines AS (
    SELECT line_id, f[1] AS tx_hash, nullif(f[2], '') AS block_hash, epoch_s, in_count, out_count,
           arrived_at
    FROM tx_fields WHERE epoch_s BETWEEN -62135596800 AND 253402300799),
raw_vout_lines AS (
    SELECT line_id, f[1] AS tx_hash, value_btc, n, f[4] AS address, arrived_at
    FROM vout_fields WHERE len(f) = 4 AND value_btc IS NOT NULL AND n IS NOT NULL),
raw_vin_lines AS (
    SELECT line_id, f[1] AS spending_tx, f[2] AS prev_tx, prev_n, arrived_at
    FROM vin_fields WHERE len(f) = 3 AND (prev_n IS NOT NULL OR (f[2] = '' AND f[3] = ''))),
vout_lines AS (SELECT * REPLACE (nullif(address, '') AS address) FROM raw_vout_lines),
vin_lines AS (SELECT * REPLACE (nullif(prev_tx, '') AS prev_tx) FROM raw_vin_lines)
