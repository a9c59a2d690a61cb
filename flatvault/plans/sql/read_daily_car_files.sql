-- read_daily_car_files: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2026-02-02', DATE '2026-03-03', INTERVAL 1 DAY) t(x) WHERE isodow(x) <= 5)
SELECT d.day, c.mark, c.model, c.engine_capacity, c.year_of_release, c.cost, c.file_date_of_relevance
FROM car_prices c JOIN d ON c.source_file = strftime(d.day, '%Y-%-m-%-d') || '.csv'
