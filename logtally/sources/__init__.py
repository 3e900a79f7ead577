"""Data sources and sinks: archives, folders, brokers and stores."""
