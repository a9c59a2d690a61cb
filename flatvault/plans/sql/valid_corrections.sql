-- valid_corrections: the rows this query returns, stated in DuckDB SQL over the stored tables.
SELECT seq, reason IS NULL AS accepted, reason FROM (
  SELECT seq, CASE WHEN address IS NULL OR address = '' THEN 'address' WHEN latitude IS NULL THEN 'latitude' WHEN longitude IS NULL THEN 'longitude' END AS reason FROM coordinate_fixes)
