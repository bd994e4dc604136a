"""Table storage: the lakehouse, change log tables and the shared scratch directory."""
