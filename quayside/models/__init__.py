"""Models for validating new data: export forecasts, tariff chapter suggestions and seasonal segments."""
