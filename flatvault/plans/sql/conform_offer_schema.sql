-- conform_offer_schema: the rows this query returns, stated in DuckDB SQL over the stored tables.
SELECT * EXCLUDE (dataflow_id, dataflow_dttm), CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude FROM offer_versions
