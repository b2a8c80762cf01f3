"""Jobs that traverse the graph of matches."""
