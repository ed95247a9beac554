"""Table schemas, dataset readers and writers, file listings and table generators."""
