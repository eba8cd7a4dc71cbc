"""DataFrame transformations and batch jobs for table maintenance."""
