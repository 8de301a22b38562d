"""Named jobs over the gateway tables. Each takes ``(spark, base)`` and returns a DataFrame."""
