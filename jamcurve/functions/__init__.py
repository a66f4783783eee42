"""Column expressions: local time and half-even buckets, GeoJSON and rings, stable rounding."""
