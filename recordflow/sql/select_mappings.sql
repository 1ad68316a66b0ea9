SELECT CAST(row_number() OVER (ORDER BY source_key, source_table, source_column) AS BIGINT) AS rank,
       id, source_table, source_column, destination_field, additional_info_key
FROM field_mappings
WHERE source_key = 'BR'
ORDER BY rank
