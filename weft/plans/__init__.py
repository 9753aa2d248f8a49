"""Jobs over the service's tables, each a function of (spark, tables folder)."""
