"""Models that infer values the fixed rules cannot determine, using each account's latest record."""
