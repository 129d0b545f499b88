"""Runnable jobs: each reads tables from a base folder and returns a DataFrame."""
