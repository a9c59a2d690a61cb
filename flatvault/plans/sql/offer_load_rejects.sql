-- offer_load_rejects: the rows this query returns, stated in DuckDB SQL over the stored tables.
SELECT dataflow_id, dataflow_dttm, id_offer, address, CASE WHEN id_offer IS NULL THEN 'id_offer' ELSE 'address' END AS reason, link_to_offer
FROM offer_snapshots WHERE id_offer IS NULL OR address IS NULL
