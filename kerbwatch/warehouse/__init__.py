"""Star schema storage: catalog tables, data loads and maintenance jobs."""
