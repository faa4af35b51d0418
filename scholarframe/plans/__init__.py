"""Jobs of (spark, tables_dir) over the corpus tables, the dump jobs, the end-to-end builds
and the whole reports, with the expected-result SQL of each job beside it."""
