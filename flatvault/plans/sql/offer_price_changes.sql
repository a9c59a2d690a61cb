-- offer_price_changes: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH k AS (SELECT *, md5(cast(id_offer AS VARCHAR) || '#' || address) AS rk, md5(concat_ws('#', coalesce(cast(id_offer AS VARCHAR), ''), coalesce(cast(amount_rooms AS VARCHAR), ''), coalesce(cast(offer_type AS VARCHAR), ''), coalesce(cast(address AS VARCHAR), ''), coalesce(cast(square AS VARCHAR), ''), coalesce(cast(house_address AS VARCHAR), ''), coalesce(cast(parking_space AS VARCHAR), ''), coalesce(cast(price AS VARCHAR), ''), coalesce(cast(phones AS VARCHAR), ''), coalesce(cast(description AS VARCHAR), ''), coalesce(cast(repair AS VARCHAR), ''), coalesce(cast(square_rooms AS VARCHAR), ''), coalesce(cast(balcony AS VARCHAR), ''), coalesce(cast(windows_oriention AS VARCHAR), ''), coalesce(cast(bathroom AS VARCHAR), ''), coalesce(cast(is_possible_with_kids_animals AS VARCHAR), ''), coalesce(cast(additional_description AS VARCHAR), ''), coalesce(cast(residential_complex_title AS VARCHAR), ''), coalesce(cast(ceiling_height AS VARCHAR), ''), coalesce(cast(lift AS VARCHAR), ''), coalesce(cast(garbage_chute AS VARCHAR), ''), coalesce(cast(link_to_offer AS VARCHAR), ''))) AS h FROM offer_snapshots WHERE id_offer IS NOT NULL AND address IS NOT NULL),
r AS (SELECT rk, dataflow_id, max(dataflow_dttm) AS dataflow_dttm, arg_min_null(price, h) AS price FROM k GROUP BY 1, 2),
l AS (SELECT *, lag(price) OVER w AS old_price, row_number() OVER w AS n FROM r WINDOW w AS (PARTITION BY rk ORDER BY dataflow_dttm, dataflow_id))
SELECT rk AS apartment_offer_rk, dataflow_dttm, old_price, price AS new_price, coalesce(CASE WHEN regexp_extract(replace(regexp_extract(regexp_replace(old_price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) <> '' THEN try_cast(regexp_extract(replace(regexp_extract(regexp_replace(old_price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END, 0.0) AS old_value, coalesce(CASE WHEN regexp_extract(replace(regexp_extract(regexp_replace(price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) <> '' THEN try_cast(regexp_extract(replace(regexp_extract(regexp_replace(price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END, 0.0) AS new_value
FROM l WHERE n > 1 AND old_price IS DISTINCT FROM price
