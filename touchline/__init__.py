"""Football league analytics on Spark: profile, curate and query raw exports."""
