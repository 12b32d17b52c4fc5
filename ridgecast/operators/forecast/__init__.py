"""Operators that build daily forecast statistics from the station list and the service's layer listing."""
