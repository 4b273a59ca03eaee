"""Reusable DataFrame transformations. Each tolerates data skew where one key holds a third of the rows."""
