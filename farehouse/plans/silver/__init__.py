"""Bronze-to-silver trip cleaning and data quality reports on the dropped rows."""
