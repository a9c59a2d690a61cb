-- region_centres: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY apartment_offer_rk ORDER BY valid_from DESC, delete_flg DESC, hashdiff_key, dataflow_id, dataflow_dttm, id_offer NULLS FIRST, amount_rooms NULLS FIRST, offer_type NULLS FIRST, address NULLS FIRST, square NULLS FIRST, house_address NULLS FIRST, parking_space NULLS FIRST, price NULLS FIRST, phones NULLS FIRST, description NULLS FIRST, repair NULLS FIRST, square_rooms NULLS FIRST, balcony NULLS FIRST, windows_oriention NULLS FIRST, bathroom NULLS FIRST, is_possible_with_kids_animals NULLS FIRST, additional_description NULLS FIRST, residential_complex_title NULLS FIRST, ceiling_height NULLS FIRST, lift NULLS FIRST, garbage_chute NULLS FIRST, link_to_offer NULLS FIRST) AS rn
    FROM offer_versions WHERE apartment_offer_rk IS NOT NULL) WHERE rn = 1),
addrs AS (SELECT DISTINCT address FROM cur WHERE delete_flg = 0),
reg AS (
  SELECT priority, region, v FROM (
    SELECT priority, region, unnest([lower(region), regexp_replace(lower(region), ' область', ''), regexp_replace(lower(region), ' край', ''), regexp_replace(lower(region), 'республика ', '')]) AS v FROM area_regions)),
addr_region AS (
  SELECT a.address,
         coalesce((SELECT arg_min(r.region, r.priority) FROM reg r WHERE contains(lower(a.address), r.v)),
                  (SELECT arg_min(c.region, c.priority) FROM city_aliases c WHERE contains(lower(a.address), lower(c.alias)))) AS region
  FROM addrs a)
SELECT c.apartment_offer_rk, ar.region, a.lat, a.lon, a.zoom FROM cur c LEFT JOIN addr_region ar ON ar.address = c.address LEFT JOIN area_regions a ON a.region = ar.region WHERE c.delete_flg = 0
