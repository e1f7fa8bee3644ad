"""Walk scores and the underlying nearest-neighbour searches."""
