"""Named queries, each a function of (spark, data_dir, **parameters) returning a DataFrame."""
