"""Table schemas, readers and storage layout."""
