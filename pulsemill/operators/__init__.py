"""DataFrame transformations that are independent of storage paths and hold no fitted state."""
