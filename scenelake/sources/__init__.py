"""Table readers and image-file sources and sinks."""
