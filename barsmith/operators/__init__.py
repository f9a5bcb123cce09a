"""DataFrame-to-DataFrame operators: staging, metrics, range replacement and reports."""
