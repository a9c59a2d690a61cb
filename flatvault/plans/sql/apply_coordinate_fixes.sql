-- apply_coordinate_fixes: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY apartment_offer_rk ORDER BY valid_from DESC, delete_flg DESC, hashdiff_key, dataflow_id, dataflow_dttm, id_offer NULLS FIRST, amount_rooms NULLS FIRST, offer_type NULLS FIRST, address NULLS FIRST, square NULLS FIRST, house_address NULLS FIRST, parking_space NULLS FIRST, price NULLS FIRST, phones NULLS FIRST, description NULLS FIRST, repair NULLS FIRST, square_rooms NULLS FIRST, balcony NULLS FIRST, windows_oriention NULLS FIRST, bathroom NULLS FIRST, is_possible_with_kids_animals NULLS FIRST, additional_description NULLS FIRST, residential_complex_title NULLS FIRST, ceiling_height NULLS FIRST, lift NULLS FIRST, garbage_chute NULLS FIRST, link_to_offer NULLS FIRST) AS rn
    FROM offer_versions WHERE apartment_offer_rk IS NOT NULL) WHERE rn = 1), acc AS (SELECT seq, address AS fix, latitude, longitude FROM coordinate_fixes WHERE address IS NOT NULL AND address <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL),
m AS (SELECT c.apartment_offer_rk, max(a.seq) AS seq FROM cur c JOIN acc a ON contains(lower(c.address), lower(a.fix)) WHERE c.delete_flg = 0 GROUP BY 1)
SELECT m.apartment_offer_rk, m.seq, a.latitude, a.longitude FROM m JOIN acc a USING (seq)
