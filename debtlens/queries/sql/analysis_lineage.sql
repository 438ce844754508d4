WITH RECURSIVE tree AS (
    SELECT entity_id, entity_id AS root_id, 0 AS depth FROM entity_params
    WHERE parent_id IS NULL OR parent_id = entity_id
        OR parent_id NOT IN (SELECT entity_id FROM entity_params)
    UNION ALL
    SELECT c.entity_id, root_id, depth + 1
    FROM tree JOIN entity_params c ON c.parent_id = tree.entity_id AND c.parent_id != c.entity_id)
SELECT entity_id, root_id, depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size
FROM entity_params LEFT JOIN tree USING (entity_id)
