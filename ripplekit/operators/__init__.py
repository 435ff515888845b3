"""Reusable DataFrame operators: joins, ordered scans, ranking, layout."""
