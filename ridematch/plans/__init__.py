"""Plans of the ride matching engine."""
