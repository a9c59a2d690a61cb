-- offer_lifetimes: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH s AS (SELECT dataflow_id, row_number() OVER (ORDER BY max(dataflow_dttm), dataflow_id) AS idx FROM offer_snapshots GROUP BY 1),
k AS (SELECT md5(cast(id_offer AS VARCHAR) || '#' || address) AS rk, dataflow_id, dataflow_dttm, md5(concat_ws('#', coalesce(cast(id_offer AS VARCHAR), ''), coalesce(cast(amount_rooms AS VARCHAR), ''), coalesce(cast(offer_type AS VARCHAR), ''), coalesce(cast(address AS VARCHAR), ''), coalesce(cast(square AS VARCHAR), ''), coalesce(cast(house_address AS VARCHAR), ''), coalesce(cast(parking_space AS VARCHAR), ''), coalesce(cast(price AS VARCHAR), ''), coalesce(cast(phones AS VARCHAR), ''), coalesce(cast(description AS VARCHAR), ''), coalesce(cast(repair AS VARCHAR), ''), coalesce(cast(square_rooms AS VARCHAR), ''), coalesce(cast(balcony AS VARCHAR), ''), coalesce(cast(windows_oriention AS VARCHAR), ''), coalesce(cast(bathroom AS VARCHAR), ''), coalesce(cast(is_possible_with_kids_animals AS VARCHAR), ''), coalesce(cast(additional_description AS VARCHAR), ''), coalesce(cast(residential_complex_title AS VARCHAR), ''), coalesce(cast(ceiling_height AS VARCHAR), ''), coalesce(cast(lift AS VARCHAR), ''), coalesce(cast(garbage_chute AS VARCHAR), ''), coalesce(cast(link_to_offer AS VARCHAR), ''))) AS h FROM offer_snapshots WHERE id_offer IS NOT NULL AND address IS NOT NULL),
p AS (SELECT DISTINCT k.rk, s.idx FROM k JOIN s USING (dataflow_id)),
g AS (SELECT rk, count(*) FILTER (WHERE gap > 1) AS returns FROM (SELECT rk, idx - lag(idx) OVER (PARTITION BY rk ORDER BY idx) AS gap FROM p) GROUP BY 1)
SELECT k.rk AS apartment_offer_rk, min(dataflow_dttm) AS first_seen, max(dataflow_dttm) AS last_seen, count(DISTINCT dataflow_id) AS snapshots,
       any_value(g.returns) AS returns, count(DISTINCT h) AS versions
FROM k JOIN g USING (rk) GROUP BY 1
