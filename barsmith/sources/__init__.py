"""Sources and sinks: input tables, landed CSV files, the quote provider and JDBC."""
