"""Named jobs: each reads tables from a data folder and returns its result DataFrame."""
