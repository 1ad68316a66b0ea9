-- Sources named by each usable listing: one row per distinct key of its countries object.
SELECT DISTINCT listing_id, unnest(json_keys(body, '$.countries')) AS source_key,
       'companies' AS source_table
FROM catalog_listings
WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.countries') = 'OBJECT'
