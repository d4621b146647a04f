"""Next-month spending prediction for a news site's readers."""
