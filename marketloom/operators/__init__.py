"""DataFrame transformations that are independent of storage paths and compose with ``DataFrame.transform``."""
