-- mart_rejects: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY apartment_offer_rk ORDER BY valid_from DESC, delete_flg DESC, hashdiff_key, dataflow_id, dataflow_dttm, id_offer NULLS FIRST, amount_rooms NULLS FIRST, offer_type NULLS FIRST, address NULLS FIRST, square NULLS FIRST, house_address NULLS FIRST, parking_space NULLS FIRST, price NULLS FIRST, phones NULLS FIRST, description NULLS FIRST, repair NULLS FIRST, square_rooms NULLS FIRST, balcony NULLS FIRST, windows_oriention NULLS FIRST, bathroom NULLS FIRST, is_possible_with_kids_animals NULLS FIRST, additional_description NULLS FIRST, residential_complex_title NULLS FIRST, ceiling_height NULLS FIRST, lift NULLS FIRST, garbage_chute NULLS FIRST, link_to_offer NULLS FIRST) AS rn
    FROM offer_versions WHERE apartment_offer_rk IS NOT NULL) WHERE rn = 1)
SELECT * EXCLUDE (rn), 'apartment_offer_rk' AS reason FROM (SELECT *, NULL AS rn FROM offer_versions WHERE apartment_offer_rk IS NULL)
UNION ALL
SELECT * EXCLUDE (rn), CASE WHEN address IS NULL THEN 'address' ELSE 'price' END FROM cur WHERE delete_flg = 0 AND (address IS NULL OR price IS NULL)
