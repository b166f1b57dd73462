SELECT
    *,
    if(held_out, NULL, ntile(5) OVER (PARTITION BY held_out, family ORDER BY line_id) - 1)::INTEGER AS family_fold,
    if(held_out, NULL, ntile(5) OVER (PARTITION BY held_out, label ORDER BY line_id) - 1)::INTEGER AS label_fold
FROM (SELECT line_id, family, label, md5('30:' || line_id) < '199a' AS held_out FROM {{domains/labelled_names}})
