"""Generic DataFrame operators with no trial-specific logic. All tolerate heavy key skew."""
