"""Data quality checks for header, record and snapshot issues that a lenient refresh would hide."""
