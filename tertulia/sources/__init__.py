"""Sources and sinks: snapshots, the paginated API, relational databases and the warehouse."""
