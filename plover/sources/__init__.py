"""Sources and sinks: tweet files, message transports and table stores."""
