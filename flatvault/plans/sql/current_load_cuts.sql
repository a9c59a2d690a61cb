-- current_load_cuts: the rows this query returns, stated in DuckDB SQL over the stored tables.
SELECT job_nm, table_nm, cut_field_nm, max(CASE WHEN regexp_matches(cut_field_value, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(cut_field_value, 'T', ' ') AS TIMESTAMP) END) AS cut FROM load_cuts GROUP BY 1, 2, 3
