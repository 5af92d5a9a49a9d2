"""Reporting layer for dashboards: stable views, business measures, and the reports built from those measures."""
