-- valid_pages: the rows this query returns, stated in DuckDB SQL over the stored tables.
SELECT page_id, requested_page, shown_page, coalesce(shown_page = requested_page, false) AS valid FROM (
  SELECT page_id, requested_page, CASE WHEN NOT regexp_matches(url, '[?&]p=') THEN 1 ELSE try_cast(regexp_extract(url, '[?&]p=([^&#]*)', 1) AS INTEGER) END AS shown_page
  FROM listing_pages WHERE requested_page IS NOT NULL)
