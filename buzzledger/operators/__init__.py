"""DataFrame transformations that make up the monitoring pipeline."""
