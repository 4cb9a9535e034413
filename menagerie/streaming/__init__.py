"""Incremental jobs. Each processes new data since its last checkpoint and can be safely stopped at any time."""
