-- changed_offers: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY apartment_offer_rk ORDER BY valid_from DESC, delete_flg DESC, hashdiff_key, dataflow_id, dataflow_dttm, id_offer NULLS FIRST, amount_rooms NULLS FIRST, offer_type NULLS FIRST, address NULLS FIRST, square NULLS FIRST, house_address NULLS FIRST, parking_space NULLS FIRST, price NULLS FIRST, phones NULLS FIRST, description NULLS FIRST, repair NULLS FIRST, square_rooms NULLS FIRST, balcony NULLS FIRST, windows_oriention NULLS FIRST, bathroom NULLS FIRST, is_possible_with_kids_animals NULLS FIRST, additional_description NULLS FIRST, residential_complex_title NULLS FIRST, ceiling_height NULLS FIRST, lift NULLS FIRST, garbage_chute NULLS FIRST, link_to_offer NULLS FIRST) AS rn
    FROM offer_versions WHERE apartment_offer_rk IS NOT NULL) WHERE rn = 1), snap AS (SELECT dataflow_id FROM offer_snapshots GROUP BY 1 ORDER BY max(dataflow_dttm), dataflow_id LIMIT 1),
k AS (SELECT *, md5(cast(id_offer AS VARCHAR) || '#' || address) AS rk, md5(concat_ws('#', coalesce(cast(id_offer AS VARCHAR), ''), coalesce(cast(amount_rooms AS VARCHAR), ''), coalesce(cast(offer_type AS VARCHAR), ''), coalesce(cast(address AS VARCHAR), ''), coalesce(cast(square AS VARCHAR), ''), coalesce(cast(house_address AS VARCHAR), ''), coalesce(cast(parking_space AS VARCHAR), ''), coalesce(cast(price AS VARCHAR), ''), coalesce(cast(phones AS VARCHAR), ''), coalesce(cast(description AS VARCHAR), ''), coalesce(cast(repair AS VARCHAR), ''), coalesce(cast(square_rooms AS VARCHAR), ''), coalesce(cast(balcony AS VARCHAR), ''), coalesce(cast(windows_oriention AS VARCHAR), ''), coalesce(cast(bathroom AS VARCHAR), ''), coalesce(cast(is_possible_with_kids_animals AS VARCHAR), ''), coalesce(cast(additional_description AS VARCHAR), ''), coalesce(cast(residential_complex_title AS VARCHAR), ''), coalesce(cast(ceiling_height AS VARCHAR), ''), coalesce(cast(lift AS VARCHAR), ''), coalesce(cast(garbage_chute AS VARCHAR), ''), coalesce(cast(link_to_offer AS VARCHAR), ''))) AS h FROM offer_snapshots WHERE dataflow_id IN (SELECT dataflow_id FROM snap) AND id_offer IS NOT NULL AND address IS NOT NULL),
f AS (SELECT rk, min(h) AS h, arg_min_null(id_offer, h) AS id_offer, arg_min_null(address, h) AS address, arg_min_null(price, h) AS price FROM k GROUP BY 1),
live AS (SELECT * FROM cur WHERE delete_flg = 0),
delta AS (
  SELECT f.rk AS apartment_offer_rk, CASE WHEN l.apartment_offer_rk IS NULL THEN 'new' ELSE 'changed' END AS change, f.h AS hashdiff_key,
         f.id_offer, f.address, f.price, l.hashdiff_key AS old_hashdiff, l.price AS old_price
  FROM f LEFT JOIN live l ON l.apartment_offer_rk = f.rk WHERE l.apartment_offer_rk IS NULL OR l.hashdiff_key <> f.h
  UNION ALL
  SELECT l.apartment_offer_rk, 'deleted', l.hashdiff_key, l.id_offer, l.address, l.price, NULL, NULL FROM live l WHERE l.apartment_offer_rk NOT IN (SELECT rk FROM f))
SELECT apartment_offer_rk, old_hashdiff, hashdiff_key AS new_hashdiff, old_price, price AS new_price FROM delta WHERE change = 'changed'
