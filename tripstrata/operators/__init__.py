"""Generic DataFrame transformations, independent of the trip schema."""
