"""Reading tables and raw feeds, and the sinks that publish results."""
