"""Table maintenance for late-arriving ratings, catalog changes and failed loads."""
