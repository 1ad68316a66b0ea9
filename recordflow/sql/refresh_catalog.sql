-- One row per source ever listed, with first and last sighting and presence in the latest listing.
WITH usable AS (
  SELECT listing_id, listed_at, body FROM catalog_listings
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.countries') = 'OBJECT'),
keys AS (
  SELECT DISTINCT listing_id, listed_at, unnest(json_keys(body, '$.countries')) AS source_key
  FROM usable),
latest AS (SELECT arg_max(listing_id, (listed_at, listing_id)) AS listing_id FROM usable)
SELECT source_key, 'companies' AS source_table, min(listed_at) AS first_listed_at,
       max(listed_at) AS last_listed_at, CAST(count(DISTINCT listing_id) AS BIGINT) AS listings,
       bool_or(listing_id = (SELECT listing_id FROM latest)) AS in_latest
FROM keys
GROUP BY source_key
