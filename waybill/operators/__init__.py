"""Reports, lookups, data-quality checks, dimension histories and table builders."""
