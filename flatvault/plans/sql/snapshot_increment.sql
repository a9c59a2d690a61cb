-- snapshot_increment: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH c AS (SELECT max(CASE WHEN regexp_matches(cut_field_value, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(cut_field_value, 'T', ' ') AS TIMESTAMP) END) AS cut FROM load_cuts WHERE job_nm = 'OFFER_SAT_LOAD')
SELECT dataflow_id, max(dataflow_dttm) AS dataflow_dttm, count(*) AS rows FROM offer_snapshots, c WHERE c.cut IS NULL OR dataflow_dttm > c.cut GROUP BY 1
