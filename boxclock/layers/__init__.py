"""Business rules for each warehouse layer, implemented as DataFrame transformations."""
