"""Transform raw station uploads into cleaned readings, summaries and data quality checks."""
