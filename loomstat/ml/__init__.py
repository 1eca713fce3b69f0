"""Feature preprocessing stages and the two training recipes for the overall score."""
