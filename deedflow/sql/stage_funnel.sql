-- Rows per period at each stage.
, raw_counts AS (
    SELECT source_file, count(*) AS n FROM typed GROUP BY source_file
), staged_counts AS (
    SELECT source_file, count(*) AS n FROM staged GROUP BY source_file
), sales_counts AS (
    SELECT source_file, count(*) AS n FROM sales GROUP BY source_file
), kept_counts AS (
    SELECT source_file, count(*) AS n FROM kept GROUP BY source_file
), fact_counts AS (
    SELECT source_file, count(*) AS n FROM fact GROUP BY source_file
)
SELECT r.source_file,
       CAST(r.n AS BIGINT) AS raw_lines,
       CAST(coalesce(s.n, 0) AS BIGINT) AS staged,
       CAST(coalesce(sa.n, 0) AS BIGINT) AS sales,
       CAST(coalesce(k.n, 0) AS BIGINT) AS deduplicated,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fact
FROM raw_counts r
LEFT JOIN staged_counts s USING (source_file)
LEFT JOIN sales_counts sa USING (source_file)
LEFT JOIN kept_counts k USING (source_file)
LEFT JOIN fact_counts f USING (source_file)
