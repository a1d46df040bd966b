"""DataFrame operators: term features, archive expansion, PDF text, sinks."""
