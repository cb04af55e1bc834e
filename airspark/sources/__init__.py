"""Reading inputs: stored tables, CSV files, delivered feed lines and JDBC."""
