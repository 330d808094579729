"""Sources and sinks: raw extracts, lossless CSV, JDBC tables and appends by column name."""
