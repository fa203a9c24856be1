"""Sources and sinks: declared table loads, feed lines, Parquet and CSV writers."""
