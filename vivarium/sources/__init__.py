"""Table loaders, file scans and report writers."""
