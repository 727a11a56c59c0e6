SELECT object_key, pos, coalesce(json_type(e) = 'OBJECT', false) AS is_object, title
FROM decoded
WHERE origin = 'stored'
