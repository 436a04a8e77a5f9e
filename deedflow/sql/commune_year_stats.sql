-- Municipality-by-year statistics over priced fact rows.
SELECT * FROM agg
