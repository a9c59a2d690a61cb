-- display_price: the rows this query returns, stated in DuckDB SQL over the stored tables.
SELECT price, coalesce(CASE WHEN regexp_extract(replace(regexp_extract(regexp_replace(price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) <> '' THEN try_cast(regexp_extract(replace(regexp_extract(regexp_replace(price, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g'), '^[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]*', 0), ',', '.'), '^([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END, 0.0) AS value FROM (SELECT DISTINCT price FROM offer_snapshots)
