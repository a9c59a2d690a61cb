-- bounding_box: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY apartment_offer_rk ORDER BY valid_from DESC, delete_flg DESC, hashdiff_key, dataflow_id, dataflow_dttm, id_offer NULLS FIRST, amount_rooms NULLS FIRST, offer_type NULLS FIRST, address NULLS FIRST, square NULLS FIRST, house_address NULLS FIRST, parking_space NULLS FIRST, price NULLS FIRST, phones NULLS FIRST, description NULLS FIRST, repair NULLS FIRST, square_rooms NULLS FIRST, balcony NULLS FIRST, windows_oriention NULLS FIRST, bathroom NULLS FIRST, is_possible_with_kids_animals NULLS FIRST, additional_description NULLS FIRST, residential_complex_title NULLS FIRST, ceiling_height NULLS FIRST, lift NULLS FIRST, garbage_chute NULLS FIRST, link_to_offer NULLS FIRST) AS rn
    FROM offer_versions WHERE apartment_offer_rk IS NOT NULL) WHERE rn = 1),
parsed AS (
  SELECT query, requested_at, CASE WHEN regexp_matches(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$') THEN try_cast(regexp_extract(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$', 2) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$') THEN try_cast(regexp_extract(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS longitude
  FROM (SELECT query, requested_at, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.response.GeoObjectCollection.featureMember[0].GeoObject.Point.pos') END AS pos FROM geocoder_replies)),
lookup AS (
  SELECT query, count(*) AS attempts,
         arg_max(latitude, (requested_at, latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude,
         arg_max(longitude, (requested_at, latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
  FROM parsed GROUP BY query),
acc AS (SELECT seq, address AS fix, latitude, longitude FROM coordinate_fixes WHERE address IS NOT NULL AND address <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL),
live AS (SELECT * FROM cur WHERE delete_flg = 0 AND address IS NOT NULL AND price IS NOT NULL),
fixm AS (SELECT l.apartment_offer_rk, max(a.seq) AS seq FROM live l JOIN acc a ON contains(lower(l.address), lower(a.fix)) GROUP BY 1),
mart AS (
  SELECT l.apartment_offer_rk, l.valid_from, l.hashdiff_key, l.id_offer, l.amount_rooms, l.address, l.square, l.price, l.description, l.link_to_offer,
         CASE WHEN f.seq IS NOT NULL THEN a.latitude ELSE g.latitude END AS latitude,
         CASE WHEN f.seq IS NOT NULL THEN a.longitude ELSE g.longitude END AS longitude
  FROM live l LEFT JOIN fixm f USING (apartment_offer_rk) LEFT JOIN acc a ON a.seq = f.seq
  LEFT JOIN lookup g ON g.query = (CASE WHEN l.address IS NULL OR regexp_replace(l.address, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g') = '' THEN NULL WHEN contains(lower(l.address), 'россия') THEN l.address ELSE l.address || ', Россия' END)),
b AS (SELECT min(latitude) s, max(latitude) n, min(longitude) w, max(longitude) e, count(*) AS points FROM mart WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT s - 0.1 * (n - s) AS south, w - 0.1 * (e - w) AS west, n + 0.1 * (n - s) AS north, e + 0.1 * (e - w) AS east, points FROM b WHERE points > 0
