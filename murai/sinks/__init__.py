"""Writers: keyed document collections, the partitioned fact table, archives and feature files."""
