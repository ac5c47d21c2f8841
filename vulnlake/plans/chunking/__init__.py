"""Jobs that split source files into chunks."""
