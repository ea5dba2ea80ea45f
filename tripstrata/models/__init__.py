"""Models trained on historical trips: tariffs, durations, districts, demand and rules."""
