"""Sources and sinks: file formats, catalog tables, SQL, partition-aware writes and ingestion jobs."""
