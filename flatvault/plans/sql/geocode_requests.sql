-- geocode_requests: the rows this query returns, stated in DuckDB SQL over the stored tables.
SELECT address, CASE WHEN address IS NULL OR regexp_replace(address, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g') = '' THEN NULL WHEN contains(lower(address), 'россия') THEN address ELSE address || ', Россия' END AS request FROM (SELECT DISTINCT address FROM offer_snapshots WHERE address IS NOT NULL)
