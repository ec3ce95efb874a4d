"""Reusable DataFrame transformations for the KPIs and jobs."""
