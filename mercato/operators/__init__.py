"""DataFrame -> DataFrame operators used by the table jobs and reports."""
