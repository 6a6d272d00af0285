"""Reports on rooms, teaching, recordings and the event feed."""
