"""Data quality checks for issues that permissive extraction and loading would otherwise hide."""
