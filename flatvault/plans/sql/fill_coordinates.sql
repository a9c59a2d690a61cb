-- fill_coordinates: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY apartment_offer_rk ORDER BY valid_from DESC, delete_flg DESC, hashdiff_key, dataflow_id, dataflow_dttm, id_offer NULLS FIRST, amount_rooms NULLS FIRST, offer_type NULLS FIRST, address NULLS FIRST, square NULLS FIRST, house_address NULLS FIRST, parking_space NULLS FIRST, price NULLS FIRST, phones NULLS FIRST, description NULLS FIRST, repair NULLS FIRST, square_rooms NULLS FIRST, balcony NULLS FIRST, windows_oriention NULLS FIRST, bathroom NULLS FIRST, is_possible_with_kids_animals NULLS FIRST, additional_description NULLS FIRST, residential_complex_title NULLS FIRST, ceiling_height NULLS FIRST, lift NULLS FIRST, garbage_chute NULLS FIRST, link_to_offer NULLS FIRST) AS rn
    FROM offer_versions WHERE apartment_offer_rk IS NOT NULL) WHERE rn = 1), parsed AS (
  SELECT query, requested_at, CASE WHEN regexp_matches(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$') THEN try_cast(regexp_extract(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$', 2) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$') THEN try_cast(regexp_extract(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS longitude
  FROM (SELECT query, requested_at, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.response.GeoObjectCollection.featureMember[0].GeoObject.Point.pos') END AS pos FROM geocoder_replies)),
lookup AS (
  SELECT query, count(*) AS attempts,
         arg_max(latitude, (requested_at, latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude,
         arg_max(longitude, (requested_at, latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
  FROM parsed GROUP BY query)
SELECT c.apartment_offer_rk, CASE WHEN c.address IS NULL OR regexp_replace(c.address, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g') = '' THEN NULL WHEN contains(lower(c.address), 'россия') THEN c.address ELSE c.address || ', Россия' END AS request, g.latitude, g.longitude
FROM cur c LEFT JOIN lookup g ON g.query = (CASE WHEN c.address IS NULL OR regexp_replace(c.address, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g') = '' THEN NULL WHEN contains(lower(c.address), 'россия') THEN c.address ELSE c.address || ', Россия' END) WHERE c.delete_flg = 0
