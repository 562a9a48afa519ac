"""DataFrame-to-DataFrame building blocks of the retention reports."""
