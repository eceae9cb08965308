WITH legs AS MATERIALIZED (FROM $address_flow_edges WHERE from_address <> to_address)
SELECT a.from_address AS address_a, b.from_address AS address_b, c.from_address AS address_c,
       least(a.flow_btc, b.flow_btc, c.flow_btc) AS ring_btc
FROM legs a
JOIN legs b ON b.from_address = a.to_address
JOIN legs c ON c.from_address = b.to_address AND c.to_address = a.from_address
WHERE a.from_address < a.to_address AND c.to_address < c.from_address
