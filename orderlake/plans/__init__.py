"""Business logic for each data layer, implemented as DataFrame transformations."""
