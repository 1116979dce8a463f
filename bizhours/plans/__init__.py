"""Reports and batch jobs composed from operators."""
