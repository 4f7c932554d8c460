"""DataFrame transformations. They are independent of storage paths and write no output."""
