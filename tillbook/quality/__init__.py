"""Data quality checks on the stored layers, and the quality gates that determine whether a refresh is released."""
