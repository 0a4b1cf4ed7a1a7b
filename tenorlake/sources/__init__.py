"""Sources and sinks: input tables, quote files, the vendor feed and the Parquet lake."""
