-- hub_satellite_consistency: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH s AS (SELECT * FROM offer_versions WHERE apartment_offer_rk IS NOT NULL),
hk AS (SELECT DISTINCT apartment_offer_rk FROM offer_hub), sk AS (SELECT DISTINCT apartment_offer_rk FROM s)
SELECT 'not_in_hub' AS issue, apartment_offer_rk, CAST(NULL AS TIMESTAMP) AS valid_from FROM (SELECT * FROM sk EXCEPT SELECT * FROM hk)
UNION ALL SELECT 'no_versions', apartment_offer_rk, NULL FROM (SELECT * FROM hk EXCEPT SELECT * FROM sk)
UNION ALL SELECT DISTINCT 'bad_key', apartment_offer_rk, NULL FROM offer_hub WHERE md5(hub_key) IS DISTINCT FROM apartment_offer_rk
UNION ALL SELECT DISTINCT 'bad_hashdiff', apartment_offer_rk, valid_from FROM s WHERE md5(concat_ws('#', coalesce(cast(id_offer AS VARCHAR), ''), coalesce(cast(amount_rooms AS VARCHAR), ''), coalesce(cast(offer_type AS VARCHAR), ''), coalesce(cast(address AS VARCHAR), ''), coalesce(cast(square AS VARCHAR), ''), coalesce(cast(house_address AS VARCHAR), ''), coalesce(cast(parking_space AS VARCHAR), ''), coalesce(cast(price AS VARCHAR), ''), coalesce(cast(phones AS VARCHAR), ''), coalesce(cast(description AS VARCHAR), ''), coalesce(cast(repair AS VARCHAR), ''), coalesce(cast(square_rooms AS VARCHAR), ''), coalesce(cast(balcony AS VARCHAR), ''), coalesce(cast(windows_oriention AS VARCHAR), ''), coalesce(cast(bathroom AS VARCHAR), ''), coalesce(cast(is_possible_with_kids_animals AS VARCHAR), ''), coalesce(cast(additional_description AS VARCHAR), ''), coalesce(cast(residential_complex_title AS VARCHAR), ''), coalesce(cast(ceiling_height AS VARCHAR), ''), coalesce(cast(lift AS VARCHAR), ''), coalesce(cast(garbage_chute AS VARCHAR), ''), coalesce(cast(link_to_offer AS VARCHAR), ''))) <> hashdiff_key
