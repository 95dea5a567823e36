"""Jobs that group files into batches and dispatch them to loaders."""
