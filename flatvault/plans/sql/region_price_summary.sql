-- region_price_summary: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY apartment_offer_rk ORDER BY valid_from DESC, delete_flg DESC, hashdiff_key, dataflow_id, dataflow_dttm, id_offer NULLS FIRST, amount_rooms NULLS FIRST, offer_type NULLS FIRST, address NULLS FIRST, square NULLS FIRST, house_address NULLS FIRST, parking_space NULLS FIRST, price NULLS FIRST, phones NULLS FIRST, description NULLS FIRST, repair NULLS FIRST, square_rooms NULLS FIRST, balcony NULLS FIRST, windows_oriention NULLS FIRST, bathroom NULLS FIRST, is_possible_with_kids_animals NULLS FIRST, additional_description NULLS FIRST, residential_complex_title NULLS FIRST, ceiling_height NULLS FIRST, lift NULLS FIRST, garbage_chute NULLS FIRST, link_to_offer NULLS FIRST) AS rn
    FROM offer_versions WHERE apartment_offer_rk IS NOT NULL) WHERE rn = 1),
live AS (SELECT * FROM cur WHERE delete_flg = 0),
addrs AS (SELECT DISTINCT address FROM live),
reg AS (
  SELECT priority, region, v FROM (
    SELECT priority, region, unnest([lower(region), regexp_replace(lower(region), ' область', ''), regexp_replace(lower(region), ' край', ''), regexp_replace(lower(region), 'республика ', '')]) AS v FROM area_regions)),
addr_region AS (
  SELECT a.address,
         coalesce((SELECT arg_min(r.region, r.priority) FROM reg r WHERE contains(lower(a.address), r.v)),
                  (SELECT arg_min(c.region, c.priority) FROM city_aliases c WHERE contains(lower(a.address), lower(c.alias)))) AS region
  FROM addrs a),
v AS (SELECT ar.region, coalesce(CASE WHEN regexp_extract(replace(regexp_extract(regexp_replace(l.price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) <> '' THEN try_cast(regexp_extract(replace(regexp_extract(regexp_replace(l.price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END, 0.0) AS p FROM live l LEFT JOIN addr_region ar ON ar.address IS NOT DISTINCT FROM l.address)
SELECT region, count(*) AS offers, count(*) FILTER (WHERE p > 0) AS priced, CAST(round(avg(CAST(p AS DECIMAL(38, 8))) FILTER (WHERE p > 0), 2) AS DOUBLE) AS avg_price,
       min(p) FILTER (WHERE p > 0) AS min_price, max(p) FILTER (WHERE p > 0) AS max_price
FROM v GROUP BY 1
