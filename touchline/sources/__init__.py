"""Sources and sinks: typed table readers, JDBC extracts, snapshots and CSV."""
