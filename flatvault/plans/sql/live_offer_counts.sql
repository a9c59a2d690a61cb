-- live_offer_counts: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH k AS (SELECT *, md5(cast(id_offer AS VARCHAR) || '#' || address) AS rk, md5(concat_ws('#', coalesce(cast(id_offer AS VARCHAR), ''), coalesce(cast(amount_rooms AS VARCHAR), ''), coalesce(cast(offer_type AS VARCHAR), ''), coalesce(cast(address AS VARCHAR), ''), coalesce(cast(square AS VARCHAR), ''), coalesce(cast(house_address AS VARCHAR), ''), coalesce(cast(parking_space AS VARCHAR), ''), coalesce(cast(price AS VARCHAR), ''), coalesce(cast(phones AS VARCHAR), ''), coalesce(cast(description AS VARCHAR), ''), coalesce(cast(repair AS VARCHAR), ''), coalesce(cast(square_rooms AS VARCHAR), ''), coalesce(cast(balcony AS VARCHAR), ''), coalesce(cast(windows_oriention AS VARCHAR), ''), coalesce(cast(bathroom AS VARCHAR), ''), coalesce(cast(is_possible_with_kids_animals AS VARCHAR), ''), coalesce(cast(additional_description AS VARCHAR), ''), coalesce(cast(residential_complex_title AS VARCHAR), ''), coalesce(cast(ceiling_height AS VARCHAR), ''), coalesce(cast(lift AS VARCHAR), ''), coalesce(cast(garbage_chute AS VARCHAR), ''), coalesce(cast(link_to_offer AS VARCHAR), ''))) AS h FROM offer_snapshots WHERE id_offer IS NOT NULL AND address IS NOT NULL),
r AS (SELECT dataflow_id, rk, arg_min_null(address, h) AS address, arg_min_null(price, h) AS price FROM k GROUP BY 1, 2),
landed AS (SELECT dataflow_id, min(dataflow_dttm) AS ts FROM offer_snapshots GROUP BY 1),
addrs AS (SELECT DISTINCT address FROM r),
reg AS (
  SELECT priority, region, v FROM (
    SELECT priority, region, unnest([lower(region), regexp_replace(lower(region), ' область', ''), regexp_replace(lower(region), ' край', ''), regexp_replace(lower(region), 'республика ', '')]) AS v FROM area_regions)),
addr_region AS (
  SELECT a.address,
         coalesce((SELECT arg_min(r.region, r.priority) FROM reg r WHERE contains(lower(a.address), r.v)),
                  (SELECT arg_min(c.region, c.priority) FROM city_aliases c WHERE contains(lower(a.address), lower(c.alias)))) AS region
  FROM addrs a)
SELECT r.dataflow_id, ar.region, any_value(landed.ts) AS dataflow_dttm, count(*) AS live, quantile_disc(coalesce(CASE WHEN regexp_extract(replace(regexp_extract(regexp_replace(r.price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) <> '' THEN try_cast(regexp_extract(replace(regexp_extract(regexp_replace(r.price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END, 0.0), 0.5) AS median_value
FROM r JOIN landed USING (dataflow_id) LEFT JOIN addr_region ar USING (address) GROUP BY 1, 2
