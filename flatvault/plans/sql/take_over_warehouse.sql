-- take_over_warehouse: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH one AS (SELECT apartment_offer_rk, valid_from, delete_flg, min(hashdiff_key) AS hashdiff_key FROM offer_versions
             WHERE apartment_offer_rk IS NOT NULL GROUP BY ALL),
seq AS (SELECT *, lag(delete_flg) OVER w AS before_flg, lag(hashdiff_key) OVER w AS before_hash FROM one
        WINDOW w AS (PARTITION BY apartment_offer_rk ORDER BY valid_from, delete_flg)),
kept AS (SELECT * FROM seq WHERE before_flg IS NULL OR before_flg <> delete_flg OR (delete_flg = 0 AND before_hash <> hashdiff_key)),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY apartment_offer_rk ORDER BY valid_from, delete_flg) AS valid_to FROM kept)
SELECT apartment_offer_rk, valid_from, delete_flg, valid_to, hashdiff_key, CAST(valid_to IS NULL AS SMALLINT) AS actual_flg FROM ended
