-- date_keys: the rows this query returns, stated in DuckDB SQL over the stored tables.
SELECT source_file, day, strftime(day, '%Y-%-m-%-d') AS file_key, strftime(day, '%-d/%-m/%Y') AS rate_key FROM (
  SELECT DISTINCT source_file, try_cast(strptime(replace(source_file, '.csv', ''), '%Y-%m-%d') AS DATE) AS day FROM car_prices)
