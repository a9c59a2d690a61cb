-- version_price_history: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH v AS (
  SELECT apartment_offer_rk, valid_from, hashdiff_key, min(dataflow_id) AS dataflow_id, arg_min(price, dataflow_id) AS price
  FROM offer_versions WHERE apartment_offer_rk IS NOT NULL AND delete_flg = 0 GROUP BY 1, 2, 3),
l AS (SELECT *, lag(price) OVER w AS old_price, row_number() OVER w AS n FROM v WINDOW w AS (PARTITION BY apartment_offer_rk ORDER BY valid_from, hashdiff_key, dataflow_id))
SELECT apartment_offer_rk, valid_from, old_price, price AS new_price, coalesce(CASE WHEN regexp_extract(replace(regexp_extract(regexp_replace(old_price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) <> '' THEN try_cast(regexp_extract(replace(regexp_extract(regexp_replace(old_price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END, 0.0) AS old_value, coalesce(CASE WHEN regexp_extract(replace(regexp_extract(regexp_replace(price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) <> '' THEN try_cast(regexp_extract(replace(regexp_extract(regexp_replace(price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END, 0.0) AS new_value
FROM l WHERE n > 1 AND old_price IS DISTINCT FROM price
