"""Report jobs: each loads the input tables from a folder and returns its result DataFrame."""
