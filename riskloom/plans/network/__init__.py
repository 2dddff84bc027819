"""Graph analysis of fraud across accounts and geographic regions."""
