"""Sources and sinks: source snapshots, lake layers, JDBC databases and CSV seed files."""
