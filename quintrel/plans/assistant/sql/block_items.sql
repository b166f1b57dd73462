SELECT block_id, kind, name, line_number::INTEGER AS line_number, trim(substr(trim(line, ' '), 3), ' ') AS item
FROM (
    SELECT block_id, kind, name, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
    FROM (SELECT *, string_split(examples, chr(10)) AS lines FROM bot_blocks)
)
WHERE starts_with(trim(line, ' '), '- ')
