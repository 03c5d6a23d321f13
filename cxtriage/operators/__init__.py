"""DataFrame -> DataFrame building blocks of the triage jobs."""
