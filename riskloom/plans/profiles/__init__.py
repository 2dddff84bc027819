"""Profile payments and fraud by location, time and amount."""
