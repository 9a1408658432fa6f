"""Reports over the clean tables: dashboard views, analyses and checks."""
