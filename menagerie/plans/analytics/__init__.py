"""Analytics beyond the four data marts: rankings, profiles, estimates and models."""
