"""Functions of the ride matching engine."""
