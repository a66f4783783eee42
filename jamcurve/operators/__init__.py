"""DataFrame-to-DataFrame building blocks: cleaning and dedup, segment base, profiles, live rows, sequences."""
