"""Match reports: coverage, profiles, ambiguity and accuracy metrics."""
