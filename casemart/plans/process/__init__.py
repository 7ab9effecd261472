"""Process mining over the event log: timelines, transitions, conformance and handovers."""
