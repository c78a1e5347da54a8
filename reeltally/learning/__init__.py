"""Models trained on ratings: debiased scores, predictions, user preferences and abuse detection."""
