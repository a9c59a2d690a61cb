-- classify_region: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH addrs AS (SELECT DISTINCT address FROM offer_snapshots WHERE address IS NOT NULL),
reg AS (
  SELECT priority, region, v FROM (
    SELECT priority, region, unnest([lower(region), regexp_replace(lower(region), ' область', ''), regexp_replace(lower(region), ' край', ''), regexp_replace(lower(region), 'республика ', '')]) AS v FROM area_regions)),
addr_region AS (
  SELECT a.address,
         coalesce((SELECT arg_min(r.region, r.priority) FROM reg r WHERE contains(lower(a.address), r.v)),
                  (SELECT arg_min(c.region, c.priority) FROM city_aliases c WHERE contains(lower(a.address), lower(c.alias)))) AS region
  FROM addrs a)
SELECT address, region FROM addr_region
