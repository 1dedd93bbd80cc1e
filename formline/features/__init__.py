"""Feature engineering from raw entries to the model matrix: cleaning, horse history, type casting and encoding."""
