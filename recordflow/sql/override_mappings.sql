WITH last_dest AS (
  SELECT id, destination_field AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY edit_id DESC) AS rn
    FROM mapping_edits WHERE set_destination) WHERE rn = 1),
last_tf AS (
  SELECT id, transform AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY edit_id DESC) AS rn
    FROM mapping_edits WHERE set_transform) WHERE rn = 1),
hit AS (
  SELECT id, edited_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY edit_id DESC) AS rn
    FROM mapping_edits) WHERE rn = 1)
SELECT m.id, m.source_key, m.source_column,
       CASE WHEN d.id IS NOT NULL THEN d.v ELSE m.destination_field END AS destination_field,
       CASE WHEN t.id IS NOT NULL THEN t.v ELSE m.transform END AS transform,
       CASE WHEN h.id IS NOT NULL THEN 'admin' ELSE m.origin END AS origin,
       CASE WHEN h.id IS NOT NULL THEN h.edited_at ELSE m.updated_at END AS updated_at
FROM field_mappings m
LEFT JOIN last_dest d ON m.id = d.id
LEFT JOIN last_tf t ON m.id = t.id
LEFT JOIN hit h ON m.id = h.id
