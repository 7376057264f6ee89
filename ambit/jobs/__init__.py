"""End-to-end batch jobs that read files or tables and produce reports or output tables."""
