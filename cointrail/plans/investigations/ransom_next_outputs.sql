SELECT s.tx_hash, s.n, s.value_btc AS ransom_btc, spending_tx,
       o.n AS next_n, o.address AS next_address, o.value_btc AS next_btc
FROM spends s JOIN outputs o ON o.tx_hash = spending_tx
WHERE s.address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}'
