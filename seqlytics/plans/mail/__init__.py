"""Send and recipient features and open-prediction models for marketing emails."""
