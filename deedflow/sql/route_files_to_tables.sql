-- Loadable files and the raw table each one fills.
SELECT file_name,
       upper(replace(regexp_replace(file_name, '\.txt$', ''), '-', '_')) AS table_name,
       CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS load_order
FROM landing_files
WHERE folder = '' AND suffix(file_name, '.txt')
