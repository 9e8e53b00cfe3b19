"""Jobs and named queries: each reads the corpus tables from a folder and returns a DataFrame."""
