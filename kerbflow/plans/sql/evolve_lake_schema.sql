-- uses: messages, topics
SELECT
    dataset, id, deviceId, "timestamp",
    added ->> 'firmware' AS firmware,
    if(json_type(added, '$.battery') IN ('BIGINT', 'UBIGINT'), try_cast(added ->> 'battery' AS INT), NULL) AS battery,
    if(json_type(added, '$.roaming') = 'BOOLEAN', (added ->> 'roaming') = 'true', NULL) AS roaming,
    if(json_type(added, '$.tags') = 'ARRAY', json_array_length(added, '$.tags')::INT, NULL) AS tag_count,
    if(json_type(added, '$.link.bars') IN ('BIGINT', 'UBIGINT'), try_cast(added ->> '$.link.bars' AS INT), NULL) AS link_bars
FROM (SELECT *, if(received_at >= '2025-05-06 17:30:00', body, NULL) AS added FROM messages JOIN topics USING (topic))
