"""End-to-end jobs per dataset: air quality, loans, stock prices, GDP and passenger validation."""
