"""Readers and writers: input tables, the warehouse folder (snapshots, versions,
month-partitioned tables), delimited and raw-JSON files, REST and JDBC."""
