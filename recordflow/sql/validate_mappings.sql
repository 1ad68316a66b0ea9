SELECT id, source_key, source_column, destination_field
FROM field_mappings
WHERE destination_field IS NOT NULL AND destination_field NOT IN (
  'title', 'categoryName', 'address', 'neighborhood', 'street', 'city', 'postalCode', 'state',
  'countryCode', 'phoneUnformatted', 'permanentlyClosed', 'openingHours', 'website',
  'additionalInfo', 'error', 'errorDescription', 'description', 'descriptionMd', 'slug', 'email')
