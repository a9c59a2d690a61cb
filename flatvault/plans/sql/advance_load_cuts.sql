-- advance_load_cuts: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH jobs AS (SELECT * FROM (VALUES ('OFFER_HUB_LOAD', 'rv.h_offer'), ('OFFER_SAT_LOAD', 'rv.s_offer_001')) t(job_nm, table_nm)),
old AS (SELECT j.job_nm, j.table_nm, (SELECT max(CASE WHEN regexp_matches(cut_field_value, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(cut_field_value, 'T', ' ') AS TIMESTAMP) END) FROM load_cuts l WHERE l.job_nm = j.job_nm) AS cut FROM jobs j)
SELECT job_nm, table_nm, 'dataflow_dttm' AS cut_field_nm,
       strftime(coalesce((SELECT max(dataflow_dttm) FROM offer_snapshots s WHERE old.cut IS NULL OR s.dataflow_dttm > old.cut), old.cut), '%Y-%m-%d %H:%M:%S.%f') AS cut_field_value
FROM old
