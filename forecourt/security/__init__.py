"""Row-level security by dealer group.

This package only filters rows; it does not prevent direct access to a view's underlying Parquet files.
Restrict access to the warehouse directory with file system or catalog permissions.
"""
