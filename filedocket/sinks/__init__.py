"""Output sinks for tables, CSV manifests and loader messages on any Hadoop file system."""
