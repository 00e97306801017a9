"""Reading and writing: raw statistics tables, CSV and JSON files, and the
catalog of stored warehouse tables."""
