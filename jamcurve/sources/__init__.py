"""Table readers with explicit schemas and feed-document parsing."""
