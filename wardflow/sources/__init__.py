"""Typed readers and writers: snapshot tables, the request log, snapshots and exports."""
