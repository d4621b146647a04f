"""Anti-money-laundering features and models, and card spending analysis, built on a bank's customer journey log."""
