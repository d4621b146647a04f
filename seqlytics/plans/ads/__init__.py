"""Daily ad statistics: cost metrics and click forecasts."""
