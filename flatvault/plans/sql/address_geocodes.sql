-- address_geocodes: the rows this query returns, stated in DuckDB SQL over the stored tables.
WITH parsed AS (
  SELECT query, requested_at, CASE WHEN regexp_matches(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$') THEN try_cast(regexp_extract(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$', 2) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$') THEN try_cast(regexp_extract(pos, '^\s*([-+]?[0-9]+(?:\.[0-9]+)?)\s+([-+]?[0-9]+(?:\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS longitude
  FROM (SELECT query, requested_at, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.response.GeoObjectCollection.featureMember[0].GeoObject.Point.pos') END AS pos FROM geocoder_replies)),
lookup AS (
  SELECT query, count(*) AS attempts,
         arg_max(latitude, (requested_at, latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude,
         arg_max(longitude, (requested_at, latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
  FROM parsed GROUP BY query)
SELECT query, latitude, longitude, latitude IS NOT NULL AS found, attempts FROM lookup
