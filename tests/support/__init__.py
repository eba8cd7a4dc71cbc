"""Test helpers: row comparisons, a row-by-row reference implementation of the jobs, and an edge-case dataset."""
