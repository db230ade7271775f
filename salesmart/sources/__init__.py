"""Sources and sinks: raw parquet tables, spreadsheet workbooks, catalog tables."""
