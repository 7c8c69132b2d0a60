"""Table loaders, raw-line parsers and result writers."""
