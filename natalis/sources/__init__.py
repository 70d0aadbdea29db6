"""Reading stored tables and loading comma-separated extracts."""
