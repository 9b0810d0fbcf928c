"""Reports on exclusions by party, legal basis, location and start date."""
