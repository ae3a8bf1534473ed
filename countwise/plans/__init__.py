"""Runnable jobs over a folder of input tables, and where they write."""
