-- offer_address_edits: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH p AS (SELECT id_offer, address, min(dataflow_dttm) AS first_seen FROM offer_snapshots WHERE id_offer IS NOT NULL AND address IS NOT NULL GROUP BY 1, 2),
n AS (SELECT id_offer, count(*) AS n_addresses FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT p.id_offer, p.address, md5(cast(p.id_offer AS VARCHAR) || '#' || p.address) AS apartment_offer_rk, p.first_seen, n.n_addresses FROM p JOIN n USING (id_offer)
