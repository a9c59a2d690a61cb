-- vanished_hub_keys: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH h AS (SELECT DISTINCT apartment_offer_rk FROM offer_hub),
s AS (SELECT DISTINCT md5(cast(id_offer AS VARCHAR) || '#' || address) AS apartment_offer_rk FROM offer_snapshots WHERE id_offer IS NOT NULL AND address IS NOT NULL)
SELECT apartment_offer_rk, 'hub_only' AS side FROM (SELECT * FROM h EXCEPT SELECT * FROM s)
UNION ALL SELECT apartment_offer_rk, 'snapshot_only' FROM (SELECT * FROM s EXCEPT SELECT * FROM h)
