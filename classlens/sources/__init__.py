"""Table schemas, loaders, the versioned table store and output sinks."""
