"""Scheduled jobs: full and incremental refreshes from source data to validated views."""
