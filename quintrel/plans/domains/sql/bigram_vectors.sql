WITH parsed AS (
    SELECT line_no, fields[1] AS token, [try_cast(number AS FLOAT) FOR number IN fields[2:]] AS vector
    FROM (SELECT line_no, regexp_extract_all(line, '[^[:space:]]+') AS fields FROM token_vectors)
    WHERE line_no > (SELECT min(line_no) FROM token_vectors)
)
SELECT token, arg_max(vector, line_no) AS vector
FROM parsed
WHERE len(vector) = 3 AND isfinite(vector[1]) AND isfinite(vector[2]) AND isfinite(vector[3])
GROUP BY token
