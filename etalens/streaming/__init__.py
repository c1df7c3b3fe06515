"""The export feed ingested as a stream of arriving files, and the KPIs it keeps current."""
