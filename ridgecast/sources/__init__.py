"""Data sources and sinks: tables, upload folders, remote services and reports."""
