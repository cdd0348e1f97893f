"""DataFrame-to-DataFrame operators that are independent of storage paths and work on tables and micro-batches."""
