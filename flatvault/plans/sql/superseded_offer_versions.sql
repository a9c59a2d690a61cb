-- superseded_offer_versions: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH d AS (SELECT DISTINCT * FROM offer_versions WHERE apartment_offer_rk IS NOT NULL AND actual_flg = 1)
SELECT apartment_offer_rk, min(valid_from) AS first_valid_from, count(*) AS actual_rows FROM d GROUP BY 1 HAVING count(*) > 1
