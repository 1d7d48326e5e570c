"""Sources and sinks: file readers, landing-file parsing and catalog table writes."""
