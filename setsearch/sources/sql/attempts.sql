-- Each attempt once, with the length of its body if that is a whole, non-empty JSON array.
SELECT *, CASE WHEN json_valid(body) THEN nullif(json_array_length(body), 0) END::INT AS elements
FROM (SELECT DISTINCT * FROM payloads)
