"""DataFrame operators: event time, quarantine, tumbling windows, sequence patterns, lateness."""
