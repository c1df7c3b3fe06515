"""Readers and writers: CSV and Parquet files, the warehouse table, JDBC and the export feed."""
