-- comparable_price: the rows this query returns, stated in DuckDB SQL over the stored tables.
SELECT price, CASE WHEN regexp_matches(price, '^[0-9]') AND regexp_matches(regexp_replace(split_part(price, ' ', 1), '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') THEN try_cast(regexp_replace(split_part(price, ' ', 1), '[^0-9.]', '', 'g') AS DOUBLE) END AS value FROM (SELECT DISTINCT price FROM offer_snapshots)
