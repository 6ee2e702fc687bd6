"""Sources and sinks: declared-schema readers, segment tables and the JDBC connector."""
