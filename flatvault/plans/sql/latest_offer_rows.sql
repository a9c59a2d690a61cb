-- latest_offer_rows: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH k AS (SELECT *, md5(cast(id_offer AS VARCHAR) || '#' || address) AS rk, md5(concat_ws('#', coalesce(cast(id_offer AS VARCHAR), ''), coalesce(cast(amount_rooms AS VARCHAR), ''), coalesce(cast(offer_type AS VARCHAR), ''), coalesce(cast(address AS VARCHAR), ''), coalesce(cast(square AS VARCHAR), ''), coalesce(cast(house_address AS VARCHAR), ''), coalesce(cast(parking_space AS VARCHAR), ''), coalesce(cast(price AS VARCHAR), ''), coalesce(cast(phones AS VARCHAR), ''), coalesce(cast(description AS VARCHAR), ''), coalesce(cast(repair AS VARCHAR), ''), coalesce(cast(square_rooms AS VARCHAR), ''), coalesce(cast(balcony AS VARCHAR), ''), coalesce(cast(windows_oriention AS VARCHAR), ''), coalesce(cast(bathroom AS VARCHAR), ''), coalesce(cast(is_possible_with_kids_animals AS VARCHAR), ''), coalesce(cast(additional_description AS VARCHAR), ''), coalesce(cast(residential_complex_title AS VARCHAR), ''), coalesce(cast(ceiling_height AS VARCHAR), ''), coalesce(cast(lift AS VARCHAR), ''), coalesce(cast(garbage_chute AS VARCHAR), ''), coalesce(cast(link_to_offer AS VARCHAR), ''))) AS h FROM offer_snapshots)
SELECT rk AS apartment_offer_rk, dataflow_id, dataflow_dttm, h AS hashdiff_key, id_offer, address, price, description FROM (
  SELECT *, row_number() OVER (PARTITION BY rk ORDER BY dataflow_dttm DESC, h) AS rn FROM k WHERE rk IS NOT NULL) WHERE rn = 1
