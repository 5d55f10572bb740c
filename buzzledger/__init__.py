"""Brand-mention monitoring for forum listings, built on PySpark."""
