"""Sources and sinks: text, delimited, JSON, Parquet, JDBC, sequence files,
wide-column cell tables, catalog tables and topic-shaped record folders."""
