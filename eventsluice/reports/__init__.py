"""Reports on landed records: duplicates, payloads, delivery and player activity."""
