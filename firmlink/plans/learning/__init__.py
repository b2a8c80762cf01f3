"""Models trained on manual review labels, declared values or unlabelled data."""
