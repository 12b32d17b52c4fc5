"""Batch entry points that call services and write tables and reports. All can be rerun after an interruption."""
