-- close_offer_versions: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH d AS (SELECT DISTINCT * EXCLUDE (actual_flg) FROM offer_versions WHERE apartment_offer_rk IS NOT NULL)
SELECT apartment_offer_rk, valid_from, delete_flg, hashdiff_key, dataflow_id,
       CAST(CASE WHEN row_number() OVER (PARTITION BY apartment_offer_rk ORDER BY valid_from DESC, delete_flg DESC, hashdiff_key, dataflow_id, dataflow_dttm, source_system_dk NULLS FIRST, id_offer NULLS FIRST, amount_rooms NULLS FIRST, offer_type NULLS FIRST, address NULLS FIRST, square NULLS FIRST, house_address NULLS FIRST, parking_space NULLS FIRST, price NULLS FIRST, phones NULLS FIRST, description NULLS FIRST, repair NULLS FIRST, square_rooms NULLS FIRST, balcony NULLS FIRST, windows_oriention NULLS FIRST, bathroom NULLS FIRST, is_possible_with_kids_animals NULLS FIRST, additional_description NULLS FIRST, residential_complex_title NULLS FIRST, ceiling_height NULLS FIRST, lift NULLS FIRST, garbage_chute NULLS FIRST, link_to_offer NULLS FIRST) = 1 THEN 1 ELSE 0 END AS SMALLINT) AS actual_flg,
       id_offer, address
FROM d
