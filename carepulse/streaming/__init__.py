"""Incremental and streaming maintenance of the cleaned visit table."""
