"""DataFrame-to-DataFrame transforms. Each is a lazy plan of built-in operators."""
