-- Column names of each delivered file's header fields.
SELECT path, CAST(pos AS INTEGER) AS position, raw_name,
       replace(replace(trim(lower(raw_name), ' '), ' ', '_'), '/', '') AS column_name
FROM (
    SELECT path, unnest(string_split(header_text, '|')) AS raw_name,
           unnest(range(1, len(string_split(header_text, '|')) + 1)) AS pos
    FROM landing_files
    WHERE suffix(file_name, '.txt')
)
