"""Readers for input tables, and writers for CSV files and restartable warehouse tables."""
