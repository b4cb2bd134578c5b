"""Sources and sinks: CSV snapshots, audit directories, JSON events and tables with atomic commits."""
